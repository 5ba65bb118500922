"""Whole CSV files under their own names: an exact dialect, a writer and a reader.

The dialect keeps null, empty text and line breaks apart: a field is quoted when it is empty text or holds a
comma, double quote, carriage return or line feed; quotes inside are doubled; null is an empty unquoted field;
a backslash is an ordinary character; records end with a line feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What the parser reports for an unquoted empty field; no real text equals it.
_NULL_MARKER = "\u0000null\u0000"
MALFORMED = "_malformed_record"


def csv_field(name: str) -> Column:
    text = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_record(columns: list[str]) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def write_csv_files(df: DataFrame, folder: str, file_col: str = "source_file") -> None:
    """Write each value of ``file_col`` as one headed CSV file of that name in ``folder``, which must not hold it yet.

    The header and records of a file are sorted together by one task, which streams them out, so a file may be
    larger than memory. Files appear under their names once they are complete; only their names reach the driver.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c != file_col]
    key = F.xxhash64(file_col).alias("file_key")
    names = [r[0] for r in df.select(file_col).distinct().collect()]
    files = spark.createDataFrame([(n,) for n in names], f"{file_col} string").select(file_col, key)
    keys = {r["file_key"]: r[file_col] for r in files.collect()}
    if len(keys) < len(names):
        raise ValueError(f"two file names share a hash: rename one of {sorted(set(names) - set(keys.values()))}")
    header = files.select("file_key", F.lit(0).alias("part"), F.lit(",".join(columns)).alias("value"))
    records = df.select(key, F.lit(1).alias("part"), csv_record(columns).alias("value"))
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (
        header.unionByName(records)
        .repartition("file_key")
        .sortWithinPartitions("file_key", "part")
        .select("file_key", "value")
        .write.partitionBy("file_key")
        .option("maxRecordsPerFile", 0)
        .text(staging)
    )
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = jvm_path(staging).getFileSystem(spark._jsc.hadoopConfiguration())
    for file_key, name in keys.items():
        (part,) = [s.getPath() for s in fs.listStatus(jvm_path(f"{staging}/file_key={file_key}"))]
        target = jvm_path(f"{folder.rstrip('/')}/{name}")
        if fs.exists(target) or not fs.rename(part, target):
            raise FileExistsError(f"{target} is there already, or can't be written")
    fs.delete(jvm_path(staging), True)


def _files_with_line_breaks(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of ``paths`` in which a quoted field holds a line feed.

    Exactly then some line of the file has an odd number of quotes, which a scan of separate lines can tell.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = spark.read.option("lineSep", "\n").text(paths).where(quotes % 2 == 1)
    return {r[0] for r in odd.select(F.col("_metadata.file_path")).distinct().collect()}


def read_csv_files(spark: SparkSession, files: dict[str, int], schema: str) -> DataFrame:
    """The records of headed CSV files of one layout, with ``source_file`` and ``_malformed_record``.

    ``files`` maps each path to its size in bytes. A file larger than a scan split is read in parallel, unless a
    field of it holds a line break. Text that doesn't fit the schema stands in ``_malformed_record`` (else null).
    """
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    large = [path for path, size in files.items() if size > split]
    whole = _files_with_line_breaks(spark, large) if large else set()
    groups = {False: [p for p in large if p not in whole]}
    groups[True] = [p for p in files if p not in set(groups[False])]
    parts = [
        spark.read.schema(f"{schema}, {MALFORMED} string")
        .options(
            header=True, quote='"', escape='"', lineSep="\n", multiLine=multi_line, nullValue=_NULL_MARKER, emptyValue="",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, columnNameOfCorruptRecord=MALFORMED,
        )
        .csv(paths)
        .withColumn("source_file", F.col("_metadata.file_name"))
        for multi_line, paths in groups.items()
        if paths
    ]
    if not parts:
        return spark.createDataFrame([], f"{schema}, {MALFORMED} string, source_file string")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
