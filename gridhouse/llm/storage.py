"""Intermediate tables in the shared folder, which cut lineage and outlive executors."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.sources.workspace import run_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, and read back from there."""
    path = run_dir(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, table: DataFrame) -> None:
    """Remove a table that ``stored`` wrote in this run, once nothing reads it any more."""
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        if "/gridhouse/llm-" in folder:
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
