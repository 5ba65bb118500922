"""A generic available-now file stream with idempotent per-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.sources.schemas import schema_of
from gridhouse.sources.workspace import path_exists


def landed_table(folder: str, name: str) -> str:
    """Stream path of a landed table: its Parquet file or folder under ``folder``."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing only that batch's partitions."""
    parts = [*(partition_by or []), "batch_id"]
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


SOURCE_GROUPS = 16
# Input of one micro-batch; a larger file is a batch of its own.
BATCH_BYTES = 64 * 2**30
# Landed files are taken whatever their age, so a file copied with an old date isn't passed over.
MAX_FILE_AGE = "36500d"
LISTING = "path string, modificationTime timestamp, length long, content binary"


def by_source(events: DataFrame) -> DataFrame:
    """Add the partition that events of one source share; any text can be a source, but not a folder name."""
    return events.withColumn("source_group", F.pmod(F.xxhash64("source"), F.lit(SOURCE_GROUPS)).cast("int"))


def read_batches(spark: SparkSession, path: str, table: str, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that batches of ``table`` wrote to ``path``, with the schema of ``transform`` even if there are none."""
    schema = transform(spark.createDataFrame([], schema_of(table))).schema
    if path_exists(spark, path) is False:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def batch_limit(max_files_per_trigger: int | None) -> dict[str, str]:
    """Reader options that bound a micro-batch: by files if their number is given, else by bytes."""
    limit = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {"maxBytesPerTrigger": str(BATCH_BYTES)}
    return {**limit, "maxFileAge": MAX_FILE_AGE}


def run_file_stream(
    spark: SparkSession,
    source_path: str,
    table: str,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file landed so far, in micro-batches, then stop (``availableNow``).

    Rerunning with the same checkpoint processes only files that arrived since.
    """
    stream = spark.readStream.schema(schema_of(table)).options(**batch_limit(max_files_per_trigger)).parquet(source_path)

    def _handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle_batch(batch, batch_id)
        finally:
            batch.unpersist()

    _drain(stream, checkpoint, _handle)


def run_listing_stream(
    spark: SparkSession,
    source_path: str,
    checkpoint: str,
    handle_files: Callable[[dict[str, int], int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """As ``run_file_stream``, but hands over each micro-batch's new files as {path: bytes}, unread.

    For formats whose files need a closer look before they are read. The checkpoint remembers the files.
    """
    listing = spark.readStream.format("binaryFile").schema(LISTING).options(**batch_limit(max_files_per_trigger)).load(source_path)

    def _handle(batch: DataFrame, batch_id: int) -> None:
        handle_files({r["path"]: r["length"] for r in batch.collect()}, batch_id)

    _drain(listing.select("path", "length"), checkpoint, _handle)


def _drain(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
