"""Mix sources to target weights by upsampling and downsampling their documents.

Document sizes are summed per source, and a budget is allocated across sources by weight. A source's
sampling rate is its target size divided by its actual size. Each document is emitted floor(rate)
times, plus once more if a hash of its id falls below the fractional part of the rate. The expected
sampled size of each source therefore equals its target, and sampling is deterministic.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barloom.llm.joins import LookupTable
from barloom.partitioning import with_row_number
from barloom.sources.folders import checkpoint_to_shared_folder

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 53


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key `None` matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources.withColumn("all", lit(0)), ["all"], [asc_nulls_last("source")], "n"
        )
        weight = lit([float(weight) for weight in weights])[
            ((col("n") - 1) % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def add_source_targets(
    sources: DataFrame, budget_factor: float, max_repeats: float
) -> DataFrame:
    """Add `target` and `rate` columns to sources that have a `source_size` and a `weight`.

    The budget is `budget_factor` times the total size and is allocated by weight. Each target is
    capped at `max_repeats` times its source's size, and the excess is redistributed by weight until
    no target exceeds its cap. If all sources are capped, the remaining budget is unused. A source
    with size or weight 0 has rate 0.
    """
    sources = checkpoint_to_shared_folder(sources)
    cap = max_repeats * col("source_size").cast("double")
    weight = col("weight")
    budget_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= budget_per_weight * weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget_factor * F.sum("source_size")
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        budget_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
    target = least(cap, budget_per_weight * weight)
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def add_copy_counts(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget_factor: float = 1.0,
    max_repeats: float = 2.0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 42,
) -> DataFrame:
    """Add the per-source `source_size`, `target` and `rate`, and the per-row `copies` count.

    `size` is a document's token count and defaults to the word count of its full `text`; null counts
    as 0. Documents with a null source are treated as one source. Duplicate rows are counted
    separately, and rows with the same id (including null) get the same random draw. Existing
    columns with any of the four output names are overwritten.
    """
    size = coalesce(word_count("text") if size is None else size, lit(0))
    doc_sizes = docs.select(docs[source_column].alias("source"), size.alias("size"))
    sources = checkpoint_to_shared_folder(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = add_source_targets(weighting(sources), budget_factor, max_repeats)
    stat_columns = ("source_size", "target", "rate")
    # Wrap the join key in an array to make the join null-safe.
    rates = LookupTable(
        targets.select(array("source").alias("key"), *stat_columns), "key"
    )

    draw = (
        shiftrightunsigned(xxhash64(lit(seed), docs[id_column]), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    passthrough = docs.drop(*stat_columns, "copies")
    rows = passthrough.select(
        array(source_column).alias("key"), draw.alias("draw"), struct("*").alias("doc")
    )
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("int")
    return rates.join(rows, "draw").select(
        "doc.*", *stat_columns, copies.cast("int").alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    **settings: float,
) -> DataFrame:
    """Emit each row unchanged `copies` times, as computed by `add_copy_counts` with the same arguments."""
    rows = docs.select(
        docs[id_column].alias("doc_id"),
        docs[source_column].alias("source"),
        (word_count("text") if size is None else size).alias("size"),
        struct("*").alias("original"),
    )
    copy_counts = add_copy_counts(rows, weighting, size=col("size"), **settings)
    return copy_counts.select(
        "original", explode(array_repeat(lit(0), "copies"))
    ).select("original.*")
