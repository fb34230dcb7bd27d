"""Per-symbol random forests. Spark parallelises across symbols; each group is one symbol's short history."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.labels import predicted_class
from barloom.models.forest import Forest
from barloom.models.small_forests import SmallForestTrainer
from barloom.models.split import TEST, TRAIN
from barloom.operators.features import MODEL_INPUTS
from barloom.partitioning import HISTORIES_PER_TASK, add_salt

FOREST_SCHEMA = (
    "symbol string, n_trees int, feature array<int>, threshold array<double>, left array<int>, "
    "counts array<int>"
)

# Training forests in small batches halves their cost; larger batches would not fit in the CPU cache.
_FORESTS_PER_BATCH = 16


def fit_and_score(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    tests_only: bool = False,
    also: Column | None = None,
) -> DataFrame:
    """Fit a forest on each key's 'train' rows and add `confidence` and `prediction` to all its rows.

    With `tests_only`, both columns are null except on 'test' rows, which are all that accuracy
    needs, and on rows matching the `also` condition.
    """

    def score_batch(
        table: pa.Table, forest_ids: np.ndarray, forests: Forest
    ) -> pa.Table:
        score_mask = table["is_wanted"].fill_null(False).to_numpy()
        confidence = np.zeros(len(table))
        confidence[score_mask] = forests.probabilities(
            _feature_matrix(table)[score_mask], forest_ids[score_mask]
        )[:, 1]
        return table.drop("is_wanted").append_column(
            "confidence", pa.array(confidence, mask=~score_mask)
        )

    should_score = col("role") == TEST if tests_only else lit(True)
    flagged_df = df.withColumn(
        "is_wanted", should_score if also is None else should_score | also
    )
    scored_df = _map_forests(
        flagged_df, keys, score_batch, _add_confidence_field(df.schema.toNullable())
    )
    return scored_df.withColumn("prediction", predicted_class(col("confidence")))


def fit_symbol_forests(df: DataFrame) -> DataFrame:
    """Fit the same forests as `fit_and_score` and serialize them for storage, one row per symbol."""

    def serialize_forests(
        table: pa.Table, forest_ids: np.ndarray, forests: Forest
    ) -> pa.Table:
        unique_ids, first_row_idx = np.unique(forest_ids, return_index=True)
        symbol_forests = [forests.of(forest_id) for forest_id in unique_ids]
        return pa.table(
            {
                "symbol": table["symbol"].take(first_row_idx),
                "n_trees": np.int32([forest.n_trees for forest in symbol_forests]),
                "feature": [np.int32(forest.feature) for forest in symbol_forests],
                "threshold": [forest.threshold for forest in symbol_forests],
                "left": [np.int32(forest.left) for forest in symbol_forests],
                "counts": [
                    np.int32(forest.counts.ravel()) for forest in symbol_forests
                ],
            }
        )

    train_df = df.filter(col("role") == TRAIN)
    input_df = train_df.select("symbol", "bar_date", "role", "label", *MODEL_INPUTS)
    return _map_forests(input_df, ["symbol"], serialize_forests, FOREST_SCHEMA)


def score_symbols(
    df: DataFrame, forests: DataFrame, row_key: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add `confidence` and `prediction` using saved forests. Symbols without a forest are dropped.

    Each call scores all of a symbol's rows, or one salt bucket of them if the symbol is a hot key.
    See `salted_join` for `sized_by`.
    """
    columns = df.columns

    def score_group(symbol_rows: pa.Table, forest: pa.Table) -> pa.Table:
        symbol_rows = symbol_rows if len(forest) else symbol_rows[:0]
        confidence = (
            _deserialize_forest(forest).probabilities(_feature_matrix(symbol_rows))[
                :, 1
            ]
            if len(symbol_rows)
            else []
        )
        return symbol_rows.select(columns).append_column(
            "confidence", pa.array(confidence, "double")
        )

    salted_dfs = add_salt(
        df, forests, ["symbol"], row_key, HISTORIES_PER_TASK, sized_by
    )
    grouped_rows, grouped_forests = (
        salted_df.groupBy("symbol", "share") for salted_df in salted_dfs
    )
    scored_df = grouped_rows.cogroup(grouped_forests).applyInArrow(
        score_group, _add_confidence_field(df.schema)
    )
    return scored_df.withColumn("prediction", predicted_class(col("confidence")))


def _map_forests(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray, Forest], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Fit a forest per key and apply `func(table, forest_ids, forests)` per batch, with one forest ID per row."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = SmallForestTrainer()
        for table in _rebatch_by_group(batches):
            forest_ids = table["opens_group"].to_numpy().cumsum() - 1
            is_train = _has_role(table, TRAIN)
            x = _feature_matrix(table)[is_train]
            y = table["label"].to_numpy()[is_train]
            forests = trainer.grow(x, y, set_sizes=np.bincount(forest_ids[is_train]))
            yield from func(table.drop("opens_group"), forest_ids, forests).to_batches()

    is_group_start = (
        row_number().over(Window.partitionBy(*keys).orderBy("bar_date")) == 1
    )
    sorted_df = df.withColumn("opens_group", is_group_start).sortWithinPartitions(
        *keys, "bar_date"
    )
    return sorted_df.mapInArrow(fit_partition, schema)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of up to `_FORESTS_PER_BATCH` complete groups."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        boundaries = np.flatnonzero(table["opens_group"])[::_FORESTS_PER_BATCH]
        yield from (table[start:end] for start, end in pairwise(boundaries))
        pending = table[boundaries.max(initial=0) :].to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _has_role(table: pa.Table, role: str) -> np.ndarray:
    return pc.equal(table["role"], role).fill_null(False).to_numpy()


def _feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [table[name].to_numpy(zero_copy_only=False) for name in MODEL_INPUTS]
    )


def _deserialize_forest(row: pa.Table) -> Forest:
    feature, threshold, left, counts = (
        row[name][0].values.to_numpy()
        for name in ("feature", "threshold", "left", "counts")
    )
    return Forest(
        row["n_trees"][0].as_py(), feature, threshold, left, counts.reshape(2, -1)
    )


def _add_confidence_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField("confidence", DoubleType())])
