"""The operators applied to whole tables: each function takes a session and the folder of the tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm import contamination, credentials, lexical_search, line_templates, packing, page_text, quality, shingle_join, surrogates, url_filter, vector_dedup

QUALITY_THRESHOLD = 0.3
#: Verdicts for hosts, their subdomains and path beginnings; the longest that fits counts.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document under a model that never saw the held-out fifth of the labels."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    weights = quality.fit_quality_model(docs, labels)
    scored = docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), quality.quality_score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def recurring_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines."""
    docs = line_templates.drop_recurring_lines(spark, _table(spark, folder, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", "text")


def shingle_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by 85 % or more."""
    groups = shingle_join.similar_documents(spark, _table(spark, folder, "documents"), size=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in which documents, with their own or other values."""
    leaks = contamination.find_leaks(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "share").distinct()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenised and packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(spark, _table(spark, folder, "documents"), tokenizer_file())


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return vector_dedup.near_duplicate_vectors(spark, _table(spark, folder, "embeddings"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return page_text.extract_main_text(spark, _table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the language models."""
    pages = url_filter.filter_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict", "score")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked parts of credentials in every document."""
    return credentials.find_credentials(_table(spark, folder, "documents"))


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = "surrogates") -> DataFrame:
    """Every document with its personal data replaced; pass a secret ``key`` in production."""
    docs = surrogates.replace_personal_data(spark, _table(spark, folder, "documents"), key)
    return docs.select("doc_id", "text", "n_entities")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical_search.search_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
