"""Text corpus preprocessing for language model training.

| Step | Module |
| --- | --- |
| Reading and writing web archives | `warc` |
| Main text extraction from HTML | `html_text` |
| Toxicity scoring | `toxicity` |
| Near-duplicate detection for text | `minhash` |
| Near-duplicate detection for embeddings | `embedding_dedup` |
| Exact top-k search | `top_k` |
| Mixing sources to target weights | `mixing` |
| Formatting chats with tool calls | `tool_calls` |
| BPE encoding and decoding | `bpe` |
| Token files for training | `token_files` |

Each step is a function that takes DataFrames and returns a DataFrame, and `jobs` applies them to a
directory of tables. In addition to the library's other dependencies, executors require
`tokenizers`, `xxhash`, `zstandard` and `pyahocorasick`.
"""
