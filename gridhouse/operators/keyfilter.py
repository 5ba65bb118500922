"""A small filter that tells which rows can't match a table of keys, so that a join need not shuffle them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BITS = 2**29  # 64 MB on every executor; with more keys than fit, more rows pass, and none is lost
_BITMAP = 2**15  # bits that one bitmap of bitmap_construct_agg holds


def mark_possible(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: false if its ``key``, a 64-bit hash, is surely not among ``keys``.

    ``keys`` has a column of the same name and is read twice, so it should be a written table. A null key and
    an empty table of keys give false.
    """
    bits = _BITMAP
    wanted = BITS_PER_KEY * keys.count()
    while bits < min(wanted, MAX_BITS):
        bits *= 2
    spot = F.pmod(F.col(key), F.lit(bits))
    number, place = F.floor(spot / _BITMAP), (spot % _BITMAP)
    # Keys are dealt by bitmap first, so that no task builds bitmaps for others to merge.
    spots = keys.select(number.alias("_number"), place.alias("_place")).repartition("_number")
    bitmaps = spots.groupBy("_number").agg(F.bitmap_construct_agg("_place").alias("_bitmap"))
    marked = df.withColumns({"_number": number, "_place": place}).join(F.broadcast(bitmaps), "_number", "left")
    return marked.withColumn(flag, F.coalesce(_bit("_bitmap", F.col("_place")), F.lit(False))).drop("_number", "_place", "_bitmap")


def _bit(bitmap: str, place: Column) -> Column:
    byte = F.substring(F.col(bitmap), F.floor(place / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1


def split_by_keys(df: DataFrame, columns: list[str], keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two: rows whose ``columns`` may be among ``keys``, and rows that surely aren't and need no join.

    ``keys`` is a written table that has the same columns in the same types; nulls count as values.
    """
    spot = F.xxhash64(*columns).alias("_spot")
    marked = mark_possible(df.select("*", spot), "_spot", keys.select(spot), "_possible")
    return tuple(marked.where(side).drop("_spot", "_possible") for side in ("_possible", "not _possible"))
