"""Global ordering operations that avoid moving all rows to a single partition. Uses built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from batchgauge.llm.udfs import sanitize_text
from batchgauge.session import SHUFFLE_PARTITIONS, materialize

RANGES_PER_PARTITION = 8


def with_running_totals(
    df: DataFrame, order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add `before`, the cumulative weight of all preceding rows, and `total`, the weight of all rows.

    `order_cols` must have no ties. Running sums are computed within range partitions, and only one subtotal per
    shuffle partition is combined globally.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("part", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("part").agg(F.sum(weight).alias("weight"))
    global_window = Window.partitionBy(F.lit(0)).orderBy("part")
    offsets = subtotals.select(
        "part",
        (F.sum("weight").over(global_window) - F.col("weight")).alias("before"),
        F.sum("weight")
        .over(
            global_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("total"),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "part")
    return with_offsets.withColumn(
        "before", F.col("before") + F.sum(weight).over(running_window) - weight
    ).drop("part")


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return each `doc_id` and `text` with the next document's text as `next_text`, wrapping around at the end.

    Documents are ordered by id (nulls first), then by text. Null texts become empty strings. Texts are shuffled once,
    into id ranges, and the first document of each range is replicated to the previous range.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63))).alias("key")
    texts = documents.select("doc_id", sanitize_text("text").alias("text"), key)
    max_ranges = RANGES_PER_PARTITION * int(
        documents.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    probabilities = F.expr(
        f"array({', '.join(f'{n / max_ranges}D' for n in range(1, max_ranges))})"
    )
    quantiles = collect_sorted_literal(
        texts.agg(F.explode(F.percentile_approx("key", probabilities, 10 * max_ranges)))
    )
    range_starts = (
        texts.groupBy(bucket_index(F.col("key"), quantiles, max_ranges))
        .agg(F.min("key").alias("head"))
        .select("head")
    )
    range_starts = collect_sorted_literal(range_starts)

    bucketed = texts.withColumn(
        "home", bucket_index(F.col("key"), range_starts, max_ranges) - 1
    )
    replica_flags = F.when(
        F.get(range_starts, F.col("home")) == F.col("key"), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    replicated = bucketed.withColumn("guest", F.explode(replica_flags))
    replicated = replicated.withColumn(
        "range",
        F.pmod(
            F.col("home") - F.col("guest"), F.greatest(F.size(range_starts), F.lit(1))
        ),
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("guest", "key", "text")
    )
    return (
        replicated.withColumn("next_text", next_text)
        .filter("guest = 0")
        .select("doc_id", "text", "next_text")
    )


def collect_sorted_literal(df: DataFrame) -> Column:
    """Collect a single-column DataFrame into an ascending array literal. The caller must bound the row count."""
    (field,) = df.schema
    (values_json,) = df.agg(F.to_json(F.sort_array(F.collect_list(df[0])))).first()
    return F.from_json(F.lit(values_json), ArrayType(field.dataType))


def bucket_index(value: Column, bounds: Column, max_bounds: int) -> Column:
    """Count the ascending `bounds` that are <= `value`, using binary search. A null value maps to bucket 0."""
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(max_bounds, 1).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(F.get(bounds, acc + step - 1) <= value, step).otherwise(0),
    )
