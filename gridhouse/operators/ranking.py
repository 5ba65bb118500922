"""Exact global ranks without moving every row to one partition.

A unique integer key is cut into ranges at its approximate quantiles, so each
range holds about as many rows whether ids are dense or sparse. Ranges are
counted (a small aggregate), prefix sums of those counts give each range's
offset, and a window partitioned by range ranks the rows inside it.
"""

from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_range(df: DataFrame, key: str, rows_per_range: int) -> DataFrame:
    """``df`` with ``_range``, a number that grows with ``key``."""
    ranges = ceil(df.count() / rows_per_range)
    if ranges <= 1:
        return df.withColumn("_range", F.lit(0.0))
    keyed = df.withColumn("_key", F.col(key).cast("double"))
    cuts = keyed.approxQuantile("_key", [k / ranges for k in range(1, ranges)], 1 / (4 * ranges))
    return Bucketizer(splits=[-inf, *sorted(set(cuts)), inf], inputCol="_key", outputCol="_range").transform(keyed).drop("_key")


def global_rank(df: DataFrame, key: str, rows_per_range: int = 1 << 20, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ascending ``key`` order (key unique, integer)."""
    with_range = _with_range(df, key, rows_per_range)
    counts = with_range.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range, so a million rows of input give one row here: ranked in a single ordered pass.
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    inner = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return (
        with_range.withColumn("_inner", inner)
        .join(offsets, "_range")
        .withColumn(rank_col, (F.col("_offset") + F.col("_inner")).cast("bigint"))
        .drop("_range", "_offset", "_inner")
    )


def drain_batches(df: DataFrame, key: str, run_size: int) -> DataFrame:
    """Batch number k of each row when rows are drained in runs of ``run_size`` in ``key`` order."""
    ranked = global_rank(df, key, rank_col="_pos")
    return ranked.withColumn("batch", ((F.col("_pos") - 1) / run_size).cast("bigint") + 1).drop("_pos")
