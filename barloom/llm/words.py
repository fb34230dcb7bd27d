"""Split texts into words that a tokenizer encodes independently of each other.

A BPE tokenizer never merges across pre-token boundaries. Texts are split only where a pre-token is
guaranteed to end: at the start of a whitespace run, and between a Latin letter and a punctuation
mark. No other Unicode table is used, so the result cannot diverge from the tokenizer's own. A word
may contain several pre-tokens or special tokens, which the tokenizer handles itself.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barloom.llm.batches import build_binary_array, get_binary_buffers

_WORDS_PER_CALL = 256
_SPACE, _MARK = 1, 2
_PROBE_TEXT = "It's  A café, (déjà vu)!\n\n\tend.\r\n 1234567 x   y: z...  "


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the boundary type each byte can start and the types each preceding
    byte pair allows."""
    boundary_types = np.zeros(256, np.uint8)
    boundary_types[list(b" \t\n\r")], boundary_types[list(b".,;:!?")] = _SPACE, _MARK
    allowed_types = np.zeros((256, 256), np.uint8)
    allowed_types[:, 0x21:] = _SPACE
    for character in map(chr, range(0x3001)):
        *prefix, last_byte = character.encode()[-2:]
        previous_byte = prefix[0] if prefix else slice(None)
        if character.isspace():
            allowed_types[previous_byte, last_byte] = 0
        elif character.isalpha() and character <= "\xff":
            allowed_types[previous_byte, last_byte] |= _MARK
    return boundary_types, allowed_types


_OPENS, _ALLOWS = _build_boundary_tables()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: the `distinct` words, and each occurrence's index in `positions`."""

    distinct: pa.Array
    positions: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words. Each text is split independently and losslessly."""
        offsets, data = get_binary_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data[2:] <= np.flatnonzero(_OPENS)[-1].item())
        is_boundary[2:][candidates] = (
            _ALLOWS[data[candidates], data[1:][candidates]]
            & _OPENS[data[2:][candidates]]
        )
        # The lookup uses the two preceding bytes, so at a text's second byte it would read the previous text.
        is_boundary[np.minimum(offsets + 1, len(data))] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = build_binary_array(boundaries, data).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def joined(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its binary value and return the per-text offsets and the bytes."""
        offsets, data = get_binary_buffers(values.take(self.positions))
        return offsets[self.text_starts], data


@dataclass(frozen=True)
class Vocabulary:
    """The tokenizer JSON that is sent to tasks, the bytes of each token ID, and the token ID dtype."""

    definition: str
    pieces: dict[int, bytes]
    id_type: np.dtype

    @classmethod
    def load(cls, tokenizer_file: str) -> "Vocabulary":
        """Load a `tokenizers` file. A bare filename is resolved against `$TOKENIZER_DIR`.

        Rejects tokenizers that do not encode words independently, such as those that add a prefix space.
        """
        base_dir = (
            ""
            if os.path.dirname(tokenizer_file)
            else os.environ.get("TOKENIZER_DIR", "")
        )
        definition = Path(base_dir, tokenizer_file).read_text(encoding="utf-8")
        token_bytes = _build_vocab_bytes(json.loads(definition))
        vocabulary = cls(
            definition,
            token_bytes,
            np.dtype("<u2" if max(token_bytes) < 2**16 else "<u4"),
        )

        encoder = WordEncoder(vocabulary)
        added_tokens = (
            token.content
            for token in encoder.tokenizer.get_added_tokens_decoder().values()
        )
        probe = "  ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        words = Words.of(pa.array([probe]))
        wordwise_ids = words.joined(encoder.encode_array(words.distinct))[1].view(
            vocabulary.id_type
        )
        if (
            wordwise_ids.tolist()
            != encoder.tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{tokenizer_file} does not encode words independently of their neighbours."
            )
        return vocabulary

    def broadcast(self, spark: SparkSession) -> Callable[[], "Vocabulary"]:
        """Broadcast this vocabulary and return a function that rebuilds it in a task. It is sent as
        plain data because executors may not have this package installed."""
        broadcast_fields = spark.sparkContext.broadcast(vars(self))
        return lambda: Vocabulary(**broadcast_fields.value)


class WordEncoder:
    """Encodes words with the `tokenizers` library, without truncation, padding or adding special tokens."""

    def __init__(
        self, vocabulary: Vocabulary, max_remembered: int | None = None
    ) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.id_type = vocabulary.id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_remembered = max_remembered
        self.remembered: dict[bytes, bytes] = {}

        self.solid_bytes = np.zeros(max(vocabulary.pieces) + 1, np.int64)
        self.solid_bytes[list(vocabulary.pieces)] = [
            len(b"".join(token.split())) for token in vocabulary.pieces.values()
        ]
        normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )
        visible_chars = (
            c
            for c in map(chr, range(0x21, 0x530))
            if unicodedata.category(c)[0] in "LNPS"
        )
        length_stable_chars = "".join(
            c for c in visible_chars if len(normalize(c).encode()) == len(c.encode())
        )
        self.is_plain = re.compile(
            f"[ \n][{re.escape(length_stable_chars)}]+"
        ).fullmatch

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token IDs, packed as `id_type`.

        The library takes twice as long on many short texts as on one long one. Plain words, which
        start with a space or newline and keep their byte length when normalized, are therefore
        encoded as a single text, and the word boundaries are recovered from the token lengths.
        """
        # A task has one core, but the library would otherwise start a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        packed_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = [
                word.decode(errors="replace")
                for word in words[start : start + _WORDS_PER_CALL]
            ]
            plain_word_ids = self._encode_together(list(filter(self.is_plain, texts)))
            packed_ids += [
                plain_word_ids.get(text) or self._ids(text).tobytes() for text in texts
            ]
        return packed_ids

    def encode_array(self, distinct_words: pa.Array) -> pa.Array:
        """Like `encode`, but cache results across calls until the cache reaches `max_remembered`."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self.remembered.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        new_words = [words[index] for index in miss_indices]
        new_ids = self.encode(new_words)
        for index, ids in zip(miss_indices, new_ids):
            packed_ids[index] = ids
        if self.max_remembered is None or len(self.remembered) < self.max_remembered:
            self.remembered.update(zip(new_words, new_ids))
        return pa.array(packed_ids, pa.large_binary())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Map plain words to their packed token IDs, or return {} if tokens and words do not align."""
        ids = self._ids("".join(words))
        token_ends = np.cumsum(np.append(0, self.solid_bytes[ids]))
        word_ends = np.cumsum([0, *(len(word.encode()) - 1 for word in words)])
        boundaries = np.searchsorted(token_ends, word_ends)
        if boundaries[-1] != len(ids) or (token_ends[boundaries] != word_ends).any():
            return {}
        packed_ids = ids.tobytes()
        byte_offsets = (boundaries * ids.itemsize).tolist()
        return {
            word: packed_ids[start:end]
            for word, (start, end) in zip(words, pairwise(byte_offsets))
        }


def _build_vocab_bytes(definition: dict) -> dict[int, bytes]:
    """Map each token ID of a byte-level vocabulary to its bytes. An end-of-word suffix becomes a space."""
    # The file stores printable bytes as their own character, and the rest as code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    end_of_word_suffix = definition["model"].get("end_of_word_suffix") or ""

    def token_to_bytes(token: str) -> bytes:
        stem = token.removesuffix(end_of_word_suffix)
        if not char_to_byte.keys() >= set(stem):
            return token.encode()
        return bytes(map(char_to_byte.get, stem)) + (b" " if stem != token else b"")

    token_bytes = {
        token_id: token_to_bytes(token)
        for token, token_id in definition["model"]["vocab"].items()
    }
    return token_bytes | {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
