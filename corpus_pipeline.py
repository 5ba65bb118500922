"""From raw documents to packed training sequences, one written table per stage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm.contamination import drop_leaks
from gridhouse.llm.line_templates import drop_recurring_lines
from gridhouse.llm.packing import pack_documents
from gridhouse.llm.quality import fit_quality_model, quality_score
from gridhouse.llm.queries import QUALITY_THRESHOLD, tokenizer_file
from gridhouse.llm.shingle_join import keep_one_of_each_group
from gridhouse.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = fit_quality_model(docs, labels)
    return docs.where(quality_score("text", weights) >= QUALITY_THRESHOLD)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without recurring lines; those that had no other line go."""
    cleaned = drop_recurring_lines(spark, docs).where("n_dropped = 0 or trim(text) <> ''")
    changed = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return pack_documents(spark, docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written and read again before the next."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return reduce(lambda docs, stage: stored(spark, stage[1](spark, docs, folder), "stage"), STAGES, documents)
