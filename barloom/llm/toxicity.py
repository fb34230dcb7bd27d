"""A toxicity classifier with counterfactual regularisation on identity terms.

Based on Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).

The features are *terms* (`cue` in column and config names): a text's words and their prefixes, so
that inflected forms share weights. Each term has a non-negative weight, and a text's score is
1 - exp(-sum of its term weights). A single insult is therefore enough to flag a text, and
surrounding non-toxic text cannot lower the score.

Abuse often mentions an identity group, so an unregularised model learns to treat the mention
itself as toxic. To counter this, every labelled sentence with an identity term is paired with
copies in which the term is replaced or removed, and the loss penalises any score difference.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from barloom.llm.batches import iter_strings
from barloom.llm.minhash import MinHashConfig
from barloom.partitioning import repartition_by_keys
from barloom.sources.folders import checkpoint_to_shared_folder

# Lowercase words for groups of people. Terms on the same line are substituted for one another.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
        "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
        "african american arab asian black chinese european hispanic indian latino mexican white",
        "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
        "bisexual gay heterosexual homosexual lesbian nonbinary queer straight transgender",
        "female male man woman",
        "boys girls men women",
        "autistic blind deaf disabled elderly",
        "ausländer christen frauen juden lesben männer muslime schwule",
        "arabes chrétiens femmes hommes homosexuels immigrés juifs musulmans",
        "cristianos gitanos hombres homosexuales inmigrantes judíos mujeres musulmanes",
    )
)

_WORD_RE = re.compile(r"[^\W_]+")
_SENTENCE_RE = re.compile(r"[^.!?\n]+")
_STEM_LENGTHS = range(3, 11)
_STEM_SUFFIX = "*"
_MAX_TERM_LENGTH = 64
_TERMS_PER_FLUSH = 200_000
_MAX_NEAR_DUPLICATES = 8
_MAX_ITERATIONS = 5_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    `max_rows_per_class` limits the labelled sample and `max_cues` the vocabulary size. A term is a
    candidate feature if it is more frequent in toxic texts, with a likelihood-ratio statistic of at
    least `min_evidence`. `fairness` is the penalty on the squared change in a sentence's summed
    weights when an identity term is swapped; 0 disables the regulariser.
    """

    max_rows_per_class: int = 20_000
    max_cues: int = 2_000
    min_evidence: float = 15.0
    sparsity: float = 0.1
    ridge: float = 0.1
    fairness: float = 50.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with per-term `weights` and an intercept, `base`."""

    base: float
    weights: dict[str, float]

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. Null is treated as empty text."""

        @arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            match_terms = _build_term_matcher(list(self.weights))
            weights = np.array(list(self.weights.values()))
            for texts in batches:
                weight_sums = np.array(
                    [weights[match_terms(text)].sum() for text in iter_strings(texts)]
                )
                yield pa.array(-np.expm1(-self.base - weight_sums))

        return predict_toxicity(text.cast("string"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on `docs` joined by id with the binary (0 or 1) labels in `labels`.

    A class with more than `max_rows_per_class` labelled ids is downsampled by id hash and
    upweighted. Null ids, null labels and other columns are ignored. Duplicate ids keep the greatest
    label and the greatest text. If either class is missing, the model has no terms and every text
    scores the smoothed fraction of toxic labels, which is 1/3 when there are no labels.
    """
    texts = docs.select(
        docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")
    )
    labels = labels.select(
        labels[id_column].alias("id"),
        (labels[label_column].cast("int") > 0).alias("toxic"),
    )
    labels = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    labels = checkpoint_to_shared_folder(
        labels.join(texts.select("id").distinct(), "id")
    )
    clean_weight, toxic_weight = (
        max(n / config.max_rows_per_class, 1) for n in _count_classes(labels)
    )

    clean_labels, toxic_labels = (
        labels.filter(col("toxic") == is_toxic)
        .orderBy(xxhash64("id"), "id")
        .limit(config.max_rows_per_class)
        for is_toxic in (False, True)
    )
    sample = repartition_by_keys(
        texts.join(broadcast(clean_labels.union(toxic_labels)), "id"), "id"
    )
    sample = checkpoint_to_shared_folder(
        sample.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    )
    sample = _cap_near_duplicates(sample)

    n_clean, n_toxic = _count_classes(sample)
    candidates = _select_candidate_terms(sample, n_clean, n_toxic, config)
    terms = candidates["cue"].to_pylist()
    intercept, weights = _fit_coordinate_descent(
        toxic_rows=_collect_term_indices(sample.filter("toxic"), terms),
        toxic_weight=toxic_weight,
        n_clean=clean_weight * n_clean,
        costs=clean_weight * candidates["n_clean"].to_numpy() + config.sparsity,
        quadratic=config.ridge * np.eye(len(terms))
        + toxic_weight * _counterfactual_penalty(sample, terms, config),
    )
    return ToxicityModel(
        intercept,
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, unchanged. Does not shuffle."""
    return docs.filter(model.score(docs[text_column]) < threshold)


def extract_terms(text: str) -> set[str]:
    """Return the lowercased words of a text and their prefixes, the latter marked with a trailing `*`."""
    words = set(_WORD_RE.findall(text.lower()))
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if length <= len(word)
    }
    return {word for word in words if len(word) <= _MAX_TERM_LENGTH} | {
        stem + _STEM_SUFFIX for stem in stems
    }


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str, float]]:
    """Yield (sentence, counterfactual, weight) for each substitution of an identity term in a sentence.

    Half of a term's weight goes to the copy that removes it. Otherwise the model could satisfy the
    penalty by scoring all groups as equally toxic.
    """
    term_to_group = {term: group for group in identity_terms for term in group}
    for sentence in _SENTENCE_RE.findall(text.lower()):
        words = _WORD_RE.findall(sentence)
        for term in sorted(term_to_group.keys() & words):
            substitutes = [
                substitute for substitute in term_to_group[term] if substitute != term
            ]
            for substitute, weight in [
                ("", 0.5),
                *((other, 0.5 / len(substitutes)) for other in substitutes),
            ]:
                yield sentence, " ".join(
                    substitute if word == term else word for word in words
                ), weight


def _count_classes(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(count_if(~col("toxic")), count_if("toxic")).first())


def _cap_near_duplicates(sample: DataFrame) -> DataFrame:
    """Limit near-duplicates so that the words of one mass-posted text do not all become features.

    Near-duplicates usually share their minimum or maximum shingle hash. Texts that share a hash are
    split into a few buckets, and a text is kept if it has the smallest id in its bucket for both hashes.
    """

    @arrow_udf("array<long>")
    def get_min_max_hashes(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            MinHashConfig().shingles(text.as_py()).view(np.int64) for text in texts
        )
        return pa.array(
            [hashes[[0, -1]] if len(hashes) else [0, 0] for hashes in shingle_sets],
            pa.list_(pa.int64()),
        )

    hashed = sample.select(
        "id", "toxic", posexplode(get_min_max_hashes(col("text").cast("binary")))
    )
    buckets = hashed.groupBy(
        "toxic", "pos", "col", pmod(F.hash("id"), lit(_MAX_NEAR_DUPLICATES))
    )
    retained_ids = (
        buckets.agg(F.min("id").alias("id"))
        .groupBy("id")
        .count()
        .filter(col("count") == 2)
    )
    return sample.join(
        broadcast(checkpoint_to_shared_folder(retained_ids)), "id", "left_semi"
    )


def _build_term_matcher(terms: Sequence[str]) -> Callable[[str], list[int]]:
    """Build an Aho-Corasick matcher that returns the indices of the `terms` in a text in a single pass."""
    automaton = ahocorasick.Automaton()
    for index, term in enumerate(terms):
        pattern = term.removesuffix(_STEM_SUFFIX)
        automaton.add_word(
            pattern,
            [*automaton.get(pattern, []), (index, len(pattern), pattern != term)],
        )
    automaton.make_automaton()

    def match_terms(text: str) -> list[int]:
        padded = f" {text.lower()} "
        matched_indices = set()
        for end, matches in automaton.iter(padded) if terms else ():
            for index, length, is_stem in matches:
                if not padded[end - length].isalnum() and (
                    is_stem or not padded[end + 1].isalnum()
                ):
                    matched_indices.add(index)
        return sorted(matched_indices)

    return match_terms


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies of each term in clean and toxic texts."""

    def flush_counts(is_toxic: bool) -> pa.RecordBatch:
        term_counts, counts[is_toxic] = counts[is_toxic], Counter()
        frequencies = np.fromiter(term_counts.values(), np.int64)
        terms = pa.array(list(term_counts), pa.string())
        return pa.record_batch(
            {
                "cue": terms,
                "n_clean": frequencies * (not is_toxic),
                "n_toxic": frequencies * is_toxic,
            }
        )

    counts = {False: Counter(), True: Counter()}
    for batch in batches:
        for is_toxic, text in zip(
            batch["toxic"].to_pylist(), iter_strings(batch["text"])
        ):
            counts[is_toxic].update(extract_terms(text))
            if len(counts[is_toxic]) >= _TERMS_PER_FLUSH:
                yield flush_counts(is_toxic)
    yield from map(flush_counts, (False, True))


def _select_candidate_terms(
    sample: DataFrame, n_clean: int, n_toxic: int, config: TrainingConfig
) -> pa.Table:
    """Return the terms most associated with toxic texts (Dunning's G-test) and their per-class counts."""
    partials = sample.select("toxic", "text").mapInArrow(
        _count_terms, "cue string, n_clean long, n_toxic long"
    )
    counts = partials.groupBy("cue").agg(
        F.sum("n_clean").alias("n_clean"), F.sum("n_toxic").alias("n_toxic")
    )

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (clean + toxic))).otherwise(0)
            for count in (clean, toxic)
        )

    clean, toxic = col("n_clean"), col("n_toxic")
    split_log_likelihood = log_likelihood(clean, toxic) + log_likelihood(
        n_clean - clean, n_toxic - toxic
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(lit(n_clean), lit(n_toxic))
    )
    significant_terms = counts.filter(
        (toxic * n_clean > clean * n_toxic) & (g_statistic >= config.min_evidence)
    )
    return (
        significant_terms.orderBy(g_statistic.desc(), "cue")
        .limit(config.max_cues)
        .toArrow()
    )


def _collect_term_indices(df: DataFrame, terms: Sequence[str]) -> pa.Array:
    @arrow_udf("array<int>")
    def find_term_indices(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_build_term_matcher(terms), iter_strings(texts))),
            pa.list_(pa.int32()),
        )

    return (
        df.select("id", find_term_indices("text").alias("cues"))
        .toArrow()
        .sort_by("id")["cues"]
        .combine_chunks()
    )


def _counterfactual_penalty(
    sample: DataFrame, terms: Sequence[str], config: TrainingConfig
) -> np.ndarray:
    """Return the matrix Q such that w'Qw / 2 is the penalty over all counterfactual pairs for weights w."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        match_terms = _build_term_matcher(terms)
        sums = Counter()
        for batch in batches:
            for text in iter_strings(batch["text"]):
                for sentence, counterfactual, weight in generate_counterfactuals(
                    text, config.identity_terms
                ):
                    before = set(match_terms(sentence))
                    after = set(match_terms(counterfactual))
                    delta = dict.fromkeys(before - after, -1) | dict.fromkeys(
                        after - before, 1
                    )
                    sums.update(
                        {
                            (a, b): weight * delta[a] * delta[b]
                            for a in delta
                            for b in delta
                        }
                    )
        if sums:
            yield pa.RecordBatch.from_pylist(
                [
                    {"a": a, "b": b, "part": partial_sum}
                    for (a, b), partial_sum in sums.items()
                ]
            )

    matrix = np.zeros((len(terms), len(terms)))
    if config.fairness and terms:
        partial_sums = sample.select("text").mapInArrow(
            compute_partial_sums, "a long, b long, part double"
        )
        for a, b, total in (
            partial_sums.groupBy("a", "b").agg(F.round(F.sum("part"), 6)).collect()
        ):
            matrix[a, b] = 2 * config.fairness * total
    return matrix


def _fit_coordinate_descent(
    toxic_rows: pa.Array,
    toxic_weight: float,
    n_clean: float,
    costs: np.ndarray,
    quadratic: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Minimise the convex penalised log loss by coordinate descent with Newton steps.

    The loss of a clean text is the sum of its weights, so clean texts reduce to the linear `costs`.
    Pseudo-counts of one toxic and two clean empty texts keep the intercept finite and positive.
    """
    row_ids = pc.list_parent_indices(toxic_rows).to_numpy()
    term_ids = pc.list_flatten(toxic_rows).to_numpy()
    order = np.argsort(term_ids, kind="stable")
    rows_by_term = np.split(
        row_ids[order],
        np.searchsorted(term_ids[order], np.arange(len(costs)), side="right"),
    )
    rows_by_term[-1] = np.arange(len(toxic_rows) + 1)
    row_weights = np.append(np.full(len(toxic_rows), toxic_weight), 1)
    costs = np.append(costs, n_clean + 2)
    quadratic = np.pad(quadratic, (0, 1))

    weights = np.append(np.zeros(len(costs) - 1), 0.1)
    weight_sums = np.full(len(row_weights), weights[-1])
    for _ in range(_MAX_ITERATIONS):
        improvement = 0.0
        for term_id, term_rows in enumerate(rows_by_term):
            odds_clean = 1 / np.expm1(np.minimum(weight_sums[term_rows], 40))
            weighted_odds = row_weights[term_rows] * odds_clean
            gradient = (
                costs[term_id] + quadratic[term_id] @ weights - weighted_odds.sum()
            )
            if weights[term_id] > 0 or gradient < 0:
                # The loss is steep as a row's weight sum nears 0, so a step may at most halve that sum.
                min_step = -min(
                    weights[term_id], weight_sums[term_rows].min(initial=np.inf) / 2
                )
                step = max(
                    -gradient
                    / (weighted_odds @ (1 + odds_clean) + quadratic[term_id, term_id]),
                    min_step,
                )
                weights[term_id] += step
                weight_sums[term_rows] += step
                improvement -= gradient * step
        if improvement < 1e-5:
            return float(weights[-1]), weights[:-1]
    raise ArithmeticError("The toxicity classifier did not converge; raise `ridge`.")
