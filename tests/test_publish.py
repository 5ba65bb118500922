"""Publishing never exposes a half-written table."""

import pytest
from pyspark.sql import functions as F

from gridhouse.sources.sinks import latest_version, publish, read_published


def test_failed_write_keeps_the_previous_version(spark, out_dir):
    good = spark.range(10).withColumn("v", F.col("id") * 2)
    publish(good, out_dir, "t")
    failing = spark.range(10).withColumn(
        "v", F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception):
        publish(failing, out_dir, "t")
    back = read_published(spark, out_dir, "t")
    assert sorted(r["v"] for r in back.collect()) == [i * 2 for i in range(10)]


def test_newest_version_wins_and_keeps_its_meta(spark, out_dir):
    publish(spark.range(3), out_dir, "t", meta={"high_water": 5})
    publish(spark.range(4), out_dir, "t", meta={"high_water": 9})
    path, meta = latest_version(spark, out_dir, "t")
    assert meta == {"high_water": 9}
    assert read_published(spark, out_dir, "t").count() == 4
    assert latest_version(spark, out_dir, "missing") is None
