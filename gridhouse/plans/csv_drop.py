"""CSV files dropped into a landing folder: loading each once, and proving that re-exported files read back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.functions import row_fingerprint
from gridhouse.operators.capacity import csv_bronze
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.csv_files import MALFORMED, read_csv_files, write_csv_files
from gridhouse.sources.schemas import BILLING_CSV_COLUMNS, CAPACITY_CSV_COLUMNS, schema_of
from gridhouse.sources.tables import read_table
from gridhouse.sources.workspace import run_dir
from gridhouse.streaming.runner import run_listing_stream, write_batch_partition

# Per Bronze table: the names of its files, their columns, and the column that a control total adds up.
DROPPED_FEEDS = {
    "capacity_reports": ("server_capacity_*.csv", CAPACITY_CSV_COLUMNS, "active_servers"),
    "billing_exports": ("billing_*.csv", BILLING_CSV_COLUMNS, "rack_count"),
}


def file_schema(table: str, columns: list[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in schema_of(table)}
    return ", ".join(f"{c} {types[c]}" for c in columns)


def load_feed(
    spark: SparkSession, landing: str, table: str, root: str, as_of: datetime, max_files_per_trigger: int | None = None
) -> None:
    """Append the files of one feed that ``root`` doesn't hold yet to its Bronze table ``bronze_<table>``.

    The stream's checkpoint remembers loaded files. Rows and the list of files are written under the number of
    their micro-batch, which a repeated micro-batch replaces, so a stop at any point neither loses nor doubles a file.
    """
    pattern, columns, _ = DROPPED_FEEDS[table]

    def load(files: dict[str, int], batch_id: int) -> None:
        rows = read_csv_files(spark, files, file_schema(table, columns))
        write_batch_partition(csv_bronze(rows, columns, as_of, other_columns=(MALFORMED,)), f"{root}/bronze_{table}", batch_id)
        listed = spark.createDataFrame([(path.rsplit("/", 1)[-1], size) for path, size in files.items()], "source_file string, bytes long")
        write_batch_partition(listed.coalesce(1), f"{root}/loaded_{table}", batch_id)

    run_listing_stream(spark, f"{landing.rstrip('/')}/{pattern}", f"{root}/_checkpoints/{table}", load, max_files_per_trigger)


def loaded_files(spark: SparkSession, table: str, root: str) -> DataFrame:
    """One row per loaded file of a feed: its rows, facilities and control total, from Bronze."""
    total = DROPPED_FEEDS[table][2]
    held = spark.read.parquet(f"{root}/bronze_{table}").groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("row_count"), F.count_distinct("facility_id").alias("facilities"), F.sum(total).alias("control_total")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return spark.read.parquet(f"{root}/loaded_{table}").join(held, "source_file", "left").select(
        F.lit(table).alias("table_name"), "source_file", count("row_count"), count("facilities"), count("control_total")
    )


def csv_drop_load_job(
    spark: SparkSession, landing: str, as_of: datetime = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Load capacity and billing files dropped into ``landing`` into Bronze, each once; reports every loaded file.

    Run it again with the same ``output_root`` to load what was dropped since. Files must be complete when they
    appear under their names (move them in), and a name is loaded once even if its file changes later.
    """
    root = output_root or run_dir(spark, "csv_drop_load")
    for table in DROPPED_FEEDS:
        load_feed(spark, landing, table, root, as_of)
    return loaded_files(spark, "capacity_reports", root).unionByName(loaded_files(spark, "billing_exports", root))


def differing_rows(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that ``left`` and ``right`` hold a different number of times: source_file, row_hash and ``surplus``.

    ``surplus`` is how many more ``left`` holds. Repeats are counted before the shuffle, and only hashes travel.
    """
    signed = [df.select("source_file", row_fingerprint(*columns).alias("row_hash"), F.lit(n).alias("n")) for df, n in ((left, 1), (right, -1))]
    return signed[0].unionByName(signed[1]).groupBy("source_file", "row_hash").agg(F.sum("n").alias("surplus")).where("surplus <> 0")


def billing_csv_roundtrip_job(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Re-export billing as one CSV file per export file, and return the records read back from these files.

    Files whose records differ from Bronze are reported in the table ``differing_files``, which is empty if all
    values survived.
    """
    root = output_root or run_dir(spark, "billing_csv_roundtrip")
    billing = read_table(spark, source_dir, "billing_exports").select("source_file", *BILLING_CSV_COLUMNS)
    write_csv_files(billing, f"{root}/csv")
    listing = spark.read.format("binaryFile").load(f"{root}/csv/*").select("path", "length")
    files = {r["path"]: r["length"] for r in listing.collect()}
    back = read_csv_files(spark, files, file_schema("billing_exports", BILLING_CSV_COLUMNS))
    differing = differing_rows(billing, back, BILLING_CSV_COLUMNS).groupBy("source_file").agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("rows_lost"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("rows_added")
    )
    differing.write.parquet(f"{root}/differing_files")
    return back.select("source_file", *BILLING_CSV_COLUMNS)
