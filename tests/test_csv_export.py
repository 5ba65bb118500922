"""Daily CSV re-exports read back to the same values."""

from datetime import datetime

from gridhouse.plans.bronze import billing_csv_ingest_job, read_daily_csv
from gridhouse.sources.schemas import BILLING_CSV_COLUMNS, schema_of
from gridhouse.sources.sinks import write_daily_csv
from pyspark.sql import functions as F


def test_tricky_names_round_trip(spark, out_dir):
    # Made-up customer names exercising CSV quoting.
    names = ['Acme, Inc.', 'He said "hi"', '  padded  ', 'Ærø Ltd', 'multi\nline', '', None]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "customer_name string, k int").withColumn(
        "export_day", F.lit("20260509")
    )
    write_daily_csv(df, f"{out_dir}/csv", "export_day")
    back = read_daily_csv(spark, f"{out_dir}/csv", "customer_name string, k int, export_day string")
    got = {r["k"]: r["customer_name"] for r in back.collect()}
    expected = {i: n for i, n in enumerate(names)}
    expected[5] = ""
    assert got == expected


def test_billing_export_round_trip(spark, sf0001, out_dir):
    bronze = billing_csv_ingest_job(spark, sf0001, datetime(2026, 6, 1), output_root=out_dir)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_of("billing_exports").fields if f.name in BILLING_CSV_COLUMNS)
    back = read_daily_csv(spark, f"{out_dir}/csv_billing", ddl + ", export_day string").select(*BILLING_CSV_COLUMNS)
    src = bronze.select(*BILLING_CSV_COLUMNS)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_days_back_keeps_files_of_the_window(spark, sf0001, out_dir):
    from gridhouse.plans.bronze import capacity_csv_ingest_job

    got = capacity_csv_ingest_job(spark, sf0001, datetime(2026, 5, 20, 13, 0), days_back=7, output_root=out_dir)
    files = {r[0] for r in got.select("_source_file").distinct().collect()}
    assert files and all("20260514" <= f.split("_")[-1][:8] <= "20260520" for f in files)
    src = spark.read.parquet(f"{sf0001}/capacity_reports.parquet")
    in_window = src.where(F.regexp_extract("source_file", r"([0-9]{8})", 1).between("20260514", "20260520"))
    assert got.count() == in_window.count()


def test_page_ingest_days_back_is_inclusive_by_hour(spark, sf0001):
    from gridhouse.functions import hour_period_ts
    from gridhouse.operators.pages import pages_to_bronze
    from gridhouse.sources.tables import read_table

    pages = read_table(spark, sf0001, "grid_pages")
    sites = read_table(spark, sf0001, "sites")
    as_of = datetime(2026, 4, 10, 7, 45)
    windowed = pages_to_bronze(pages, sites, as_of, days_back=3)
    full = pages_to_bronze(pages, sites)
    ts = hour_period_ts("eia_period")
    expected = full.where(ts.between(datetime(2026, 4, 7, 7), datetime(2026, 4, 10, 7)))
    assert windowed.count() == expected.count() > 0
    assert windowed.exceptAll(expected).count() == 0
