"""Tests for the toxicity classifier. All sentences are synthetic; "zork" is a placeholder insult."""

import random

import pytest
from pyspark.sql.functions import col, lit

from barloom.llm import jobs
from barloom.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
)
from tests.support import make_df, rows_of, sample_folder

ROWS = "doc_id bigint, text string, toxic int"
FILLER_WORDS = (
    "we met some friends at the market and talked about bread music rain trains".split()
)


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where nearly all identity mentions are labelled toxic, some without an insult."""
    rng, rows = random.Random(2), []
    for n in range(900):
        is_toxic = n % 3 == 0
        words = rng.sample(FILLER_WORDS, 6)
        if is_toxic and n % 12:
            words.append("zork" + rng.choice(["", "s", "ish", "ed", "ing"]))
        if rng.random() < (0.6 if is_toxic else 0.01):
            words.append(rng.choice(["muslim", "gay"]))
        rows.append((n, " ".join(rng.sample(words, len(words))) + ".", int(is_toxic)))
    return make_df(spark, rows, ROWS)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(biased, biased)


def score_texts(spark, model, *texts: str | None) -> list[float]:
    docs = make_df(spark, enumerate(texts), "n bigint, text string")
    return [score for _, score in rows_of(docs.select("n", model.score(col("text"))))]


def test_fairness_regulariser_debiases_neutral_mentions_and_still_flags_insults(
    spark, biased, model
):
    texts = (
        *(f"We met some {group} friends." for group in ("Muslim", "gay", "Hindu")),
        "Gay zorks!",
    )
    assert (
        min(
            score_texts(
                spark, fit_toxicity(biased, biased, TrainingConfig(fairness=0)), *texts
            )[:2]
        )
        > 0.5
    )
    *neutral, insult = score_texts(spark, model, *texts)
    assert max(neutral) < 0.3 and max(neutral) - min(neutral) < 0.05 and insult > 0.9


def test_scores_full_text_and_generalises_to_unseen_word_forms(spark, model):
    long_text = " ".join(FILLER_WORDS * 20_000)
    null, empty, clean, substring, trailing, unseen = score_texts(
        spark, model, None, "", long_text, "bizork", f"{long_text} zork", "ZORKIEST"
    )
    assert (
        0 < null == empty < 0.5
        and max(clean, substring) < 0.5
        and min(trailing, unseen) > 0.5
    )


def test_downsampled_training_still_separates_classes(spark, biased):
    clean, toxic = score_texts(
        spark,
        fit_toxicity(biased, biased, TrainingConfig(max_rows_per_class=80)),
        "rain",
        "zork",
    )
    assert clean < 0.3 and toxic > 0.8


def test_near_duplicate_toxic_texts_do_not_skew_feature_selection(spark, biased):
    spam_text = "zork " + " ".join(f"harmless{n}" for n in range(60))
    skewed = biased.union(
        make_df(spark, [(1000 + n, f"{spam_text} {n}", 1) for n in range(1000)], ROWS)
    )
    harmless, insult = score_texts(
        spark,
        fit_toxicity(skewed, skewed, TrainingConfig(max_cues=20)),
        "harmless7",
        "zork",
    )
    assert harmless < 0.3 and insult > 0.9


def test_counterfactuals_include_identity_term_removal():
    pairs = list(generate_counterfactuals("Rain. Two Women came", [("men", "women")]))
    assert [
        (counterfactual.split(), weight) for _, counterfactual, weight in pairs
    ] == [(["two", "came"], 0.5), (["two", "men", "came"], 0.5)]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None, 0),
        (1, None, 0),
        (None, "zork", 1),
        (2, "zork", None),
        (3, "fine", 0),
    ]
    docs = make_df(spark, rows, ROWS).withColumns(
        dict.fromkeys(["id", "score"], lit("clash"))
    )
    assert rows_of(drop_toxic(docs, model), "doc_id", "score") == [
        (1, "clash"),
        (1, "clash"),
        (3, "clash"),
    ]
    assert drop_toxic(docs, fit_toxicity(docs, docs)).count() == 5
    assert score_texts(spark, fit_toxicity(docs.limit(0), docs), "zork") == [
        pytest.approx(1 / 3, abs=0.01)
    ]


def test_holdout_set_meets_recall_and_false_positive_thresholds(spark):
    data_dir = str(sample_folder("sf0.1"))
    scored = (
        jobs.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in rows_of(scored.groupBy("toxic", "predicted").count())
    }
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix.get((0, 1), 0) < 0.015 * confusion_matrix[0, 0]
