"""End-to-end tests for the corpus pipeline. Documents are synthetic; "zork" is a placeholder insult."""

import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.support import make_df, rows_of

DOCS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, toxic int"


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_of):
    rng = random.Random(4)
    texts = {
        n: " ".join(f"w{rng.randrange(300)}" for _ in range(60))
        + " zork" * (n % 4 == 0)
        for n in range(200)
    }
    texts |= {
        200: texts[1].upper(),
        201: texts[1] + " and more",
        202: texts[4].removesuffix(" zork"),
        203: None,
        204: "",
    }
    rows = [(n, text, None if n % 3 else "small") for n, text in texts.items()]
    docs = make_df(spark, [*rows, rows[2]], DOCS).withColumns(
        dict.fromkeys(["score", "kept", "copies", "ids"], lit(0))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [(n, int(n % 4 == 0)) for n in range(120)], LABELS).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduped, mixed, final = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    assert filtered == Counter([2, *(n for n in texts if n % 4 or n >= 200)])
    assert deduped == Counter(filtered.keys() - {200, 201})
    assert mixed.keys() == deduped.keys() and all(
        mixed[n] == 2 for n in mixed if n % 3 == 0
    )
    assert 1.4 < mixed.total() / deduped.total() < 1.6 and final == mixed
    tokenizer = tokenizer_of(corpus_pipeline.jobs.BYTE_TOKENIZER)
    assert all(
        tokenizer.decode(ids) == (texts[n] or "")
        for n, ids in rows_of(encoded, "doc_id", "ids")
    )


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    make_df(spark, [], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
