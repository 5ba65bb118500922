"""Dropped CSV files are loaded once, and exported files read back to the same values."""

import pytest
from pyspark.sql import functions as F

from gridhouse.plans.csv_drop import billing_csv_roundtrip_job, csv_drop_load_job, differing_rows, load_feed
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.csv_files import read_csv_files, write_csv_files
from gridhouse.sources.schemas import BILLING_CSV_COLUMNS, CAPACITY_CSV_COLUMNS
from gridhouse.sources.tables import read_table
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

# Made-up customer names that try the quoting rules.
NAMES = ["Acme, Inc.", 'He said "hi"', "  padded  ", "Ærø", "two\nlines", "", None, "a\rb", "c\r\nd", "back\\slash", '\\"', '"', "a\"b\nc\"", "#x", " "]


def _sizes(spark, folder):
    return {r["path"]: r["length"] for r in spark.read.format("binaryFile").load(f"{folder}/*.csv").select("path", "length").collect()}


@pytest.mark.parametrize("split", ["134217728", "30"])
def test_every_value_survives_whole_and_split_files(spark, out_dir, split):
    rows = [(f"f{i % 2}.csv", name, i / 7 if i % 4 else None, i) for i, name in enumerate(NAMES)]
    rows += [("plain.csv", f"name {i}", float(i), i) for i in range(100, 150)]
    df = spark.createDataFrame(rows, "source_file string, name string, amount double, k long")
    write_csv_files(df, out_dir)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        back = read_csv_files(spark, _sizes(spark, out_dir), "name string, amount double, k long")
        assert sorted(spark_rows(back, df.columns), key=lambda r: r[3]) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_dialect_is_exact(spark, out_dir):
    write_csv_files(spark.createDataFrame([("a.csv", None, "", 'x "y"'), ("a.csv", " p ", "a,b", "\\")], "source_file string, a string, b string, c string").coalesce(1), out_dir)
    with open(f"{out_dir}/a.csv", newline="") as f:
        lines = f.read().split("\n")
    assert lines[0] == "a,b,c" and sorted(lines[1:]) == ["", ' p ,"a,b",\\', ',"","x ""y"""']
    with pytest.raises(FileExistsError):
        write_csv_files(spark.createDataFrame([("a.csv", "1")], "source_file string, a string"), out_dir)


def test_each_dropped_file_is_loaded_once(spark, sf0001, out_dir):
    landing, root = f"{out_dir}/landing", f"{out_dir}/lake"
    capacity = read_table(spark, sf0001, "capacity_reports").drop("ingest_seq")
    billing = read_table(spark, sf0001, "billing_exports").drop("ingest_seq")
    late = F.col("source_file") >= "server_capacity_20260520.csv"
    write_csv_files(capacity.where(~late), landing)
    write_csv_files(billing, landing)
    load_feed(spark, landing, "capacity_reports", root, DEFAULT_AS_OF, max_files_per_trigger=20)
    first = csv_drop_load_job(spark, landing, output_root=root).collect()
    assert sorted(csv_drop_load_job(spark, landing, output_root=root).collect()) == sorted(first)
    write_csv_files(capacity.where(late), landing)
    report = csv_drop_load_job(spark, landing, output_root=root)
    sums = "SELECT '{0}' t, source_file, count(*), count(DISTINCT facility_id), coalesce(sum({1}), 0) FROM {0} GROUP BY 2"
    expected = duckdb_rows(sf0001, f"{sums.format('capacity_reports', 'active_servers')} UNION ALL {sums.format('billing_exports', 'rack_count')}")[1]
    assert_same_rows(spark_rows(report), expected)
    stored = spark.read.parquet(f"{root}/bronze_capacity_reports")
    assert stored.where("_malformed_record is not null").count() == 0
    renamed = stored.withColumnRenamed("_source_file", "source_file")
    assert differing_rows(renamed, capacity, CAPACITY_CSV_COLUMNS).count() == 0


def test_billing_files_read_back_unchanged(spark, data_root, out_dir):
    for folder in ("sf0.01", "odd"):
        source = read_table(spark, f"{data_root}/{folder}", "billing_exports").select("source_file", *BILLING_CSV_COLUMNS)
        back = billing_csv_roundtrip_job(spark, f"{data_root}/{folder}", output_root=f"{out_dir}/{folder}")
        assert back.columns == source.columns
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
        assert spark.read.parquet(f"{out_dir}/{folder}/differing_files").count() == 0


def test_lost_and_repeated_rows_differ(spark):
    left = spark.createDataFrame([("f", 1), ("f", 1), ("f", 2)], "source_file string, a long")
    right = spark.createDataFrame([("f", 1), ("f", 2), ("f", None)], "source_file string, a long")
    assert sorted(r["surplus"] for r in differing_rows(left, right, ["a"]).collect()) == [-1, 1]
