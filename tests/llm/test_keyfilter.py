"""The filter never loses a key and drops most others."""

from pyspark.sql import functions as F

from gridhouse.llm.keyfilter import mark_possible


def test_keys_pass_and_most_others_do_not(spark):
    rows = spark.range(40_000).select("id", F.xxhash64("id").alias("key"))
    keys = rows.where("id % 10 = 0").select("key")
    marked = mark_possible(rows.unionByName(spark.sql("select -1L as id, cast(null as long) as key")), "key", keys, "hit")
    found = {r.id: r.hit for r in marked.collect()}
    assert len(found) == 40_001 and all(found[k] for k in range(0, 40_000, 10)) and found[-1] is False
    assert sum(found.values()) < 4_000 + 36_000 * 0.1
    assert mark_possible(rows, "key", keys.limit(0), "hit").where("hit").count() == 0
