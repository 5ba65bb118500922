"""Rows are split by whether a set of keys may hold them; nulls in a key count as values."""

from gridhouse.operators.keyfilter import split_by_keys


def test_rows_with_keys_stay_together_and_most_others_need_no_join(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 100 = 0, null, concat('F', id)) as site", "cast(id % 7 as int) as rack")
    keys = rows.where("id % 10 = 0").select("site", "rack").distinct()
    possible, untouched = split_by_keys(rows, ["site", "rack"], keys)
    found, rest = ([r.id for r in side.collect()] for side in (possible, untouched))
    assert possible.columns == rows.columns and sorted(found + rest) == list(range(20_000))
    assert set(range(0, 20_000, 10)) <= set(found) and len(found) < 4_000
