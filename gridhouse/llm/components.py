"""Connected components of a link table, computed by Spark alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm.storage import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` holds pairs of ids in two columns of any name; direction, repeats, self-links and nulls
    don't matter. Returns (node, component) for each id that has a link to another one.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): each step points the
    neighbours of an id at the smallest of them, until every component is one star. A step is two keyed
    aggregations and joins, so a hub of any degree is combined before the shuffle.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = stored(spark, edges, "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(spark, small.where("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        mark = now
