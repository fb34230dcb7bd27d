"""A single MLlib random forest trained on all symbols."""

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit

from barloom.defaults import FOREST_TREES, SEED
from barloom.functions.labels import predicted_class
from barloom.functions.numbers import clamp
from barloom.operators.features import MODEL_INPUTS
from barloom.sources.inputs import BAR_KEY

_ROWS_PER_TASK = 1_000_000
_ROWS_PER_SMALL_TASK = 4_000
# MLlib rejects infinite values, which a return on a near-zero price can produce.
_MAX_FEATURE_VALUE = 1e300


def fit_pooled_forest(
    df: DataFrame, n_rows: int, max_depth: int
) -> RandomForestClassificationModel:
    """Fit a random forest on all `n_rows` labelled rows.

    MLlib samples by row position, so partitioning and sort order must depend only on the data. The
    partition count grows with the square root of the row count for small inputs and linearly for
    large ones.
    """
    n_partitions = math.ceil(
        max(math.sqrt(n_rows / _ROWS_PER_SMALL_TASK), n_rows / _ROWS_PER_TASK)
    )
    sorted_df = (
        df.select(*BAR_KEY, *MODEL_INPUTS, "label")
        .repartition(n_partitions, *BAR_KEY)
        .sortWithinPartitions(*BAR_KEY)
    )
    return RandomForestClassifier(
        numTrees=FOREST_TREES, maxDepth=max_depth, seed=SEED
    ).fit(_assemble_features(sorted_df))


def score_pooled(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add `confidence` and `prediction`. Both are 0 if the model was trained without positive labels."""
    confidence = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    scored_df = model.transform(_assemble_features(df)).select(
        *df.columns, confidence.alias("confidence")
    )
    return scored_df.withColumn("prediction", predicted_class(col("confidence")))


def _assemble_features(df: DataFrame) -> DataFrame:
    feature_cols = (
        clamp(col(name), -_MAX_FEATURE_VALUE, _MAX_FEATURE_VALUE)
        for name in MODEL_INPUTS
    )
    return df.withColumn("features", array_to_vector(array(*feature_cols)))
