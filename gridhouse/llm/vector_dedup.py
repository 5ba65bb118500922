"""Near-duplicate embeddings: random-hyperplane buckets, exact cosine checks and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridhouse.llm.components import connected_components
from gridhouse.llm.storage import stored

#: At a cosine of 0.98 two vectors share a bit with probability 0.936, so 30 tables miss 1 link in 400,000.
TABLES = 30
BITS = 16
BLOCK = 1024


def _buckets(vectors: np.ndarray) -> np.ndarray:
    """The bucket of each vector in each table: the signs of its products with random hyperplanes."""
    planes = np.random.Generator(np.random.PCG64(vectors.shape[1])).standard_normal((vectors.shape[1], TABLES * BITS))
    signs = (vectors @ planes >= 0).reshape(len(vectors), TABLES, BITS)
    return signs @ (1 << np.arange(BITS))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            for part in range(0, int((sizes == size).sum()), 4096):
                own = batch.filter(pa.array(sizes == size)).slice(part, 4096)
                buckets = _buckets(_matrix(own["vector"], int(size)))
                nodes = np.repeat(own["node"].to_numpy(), TABLES)
                yield pa.record_batch([pa.array(nodes), pa.array(np.tile(np.arange(TABLES, dtype=np.int32), len(own))), pa.array(buckets.ravel())], names=["node", "table", "bucket"])


def _linked(rows: pa.Table, least: float) -> pa.RecordBatch:
    """Links within the groups of a table sorted by ``key``: one row per linked node and group.

    A pair counts only in the first table in which its vectors share a bucket, so it counts once.
    """
    key, own = rows["key"].to_numpy(), rows["own"].to_numpy()
    node, table, copies = rows["node"].to_numpy(), rows["table"].to_numpy(), rows["copies"].to_numpy()
    vectors = _matrix(rows["vector"].combine_chunks(), len(rows["vector"][0]))
    first, second = [], []
    at, step = np.arange(len(key)), 1
    whole = rows["one_block"].to_numpy(zero_copy_only=False)
    while True:
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        if not len(at):
            break
        for part in range(0, len(at), 65536):
            a = at[part : part + 65536]
            a = a[whole[a] | (own[a] != own[a + step])]
            a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= least]
            first.append(a)
            second.append(a + step)
        step += 1
    a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (first, second))
    linked, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    if len(a):
        buckets = _buckets(vectors[linked])
        new = (buckets[place[: len(a)]] == buckets[place[len(a) :]]).argmax(axis=1) == table[a]
        a, b = a[new], b[new]
    count = np.bincount(a, copies[b], len(key)) + np.bincount(b, copies[a], len(key))
    label = np.arange(len(key))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        if (after == label).all():
            break
        label = after
    at = np.flatnonzero(count)
    return pa.record_batch([pa.array(node[at]), pa.array(count[at].astype(np.int64)), pa.array(node[label[at]])], names=["node", "links", "head"])


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine, in double precision, is at least ``least``.
    Those without a label, or that are null, empty or zero or hold a null or non-finite number, link with
    nothing, and vectors of different length don't link. Equal vectors are joined first and weigh as many
    as they are; repeated rows link with each other. Each other pair is compared where two vectors first
    share a bucket; buckets of any size are compared in blocks, and tasks return sums, not pairs.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound & F.col("label").isNotNull(), F.col("embedding")).alias("vector"), "label")
    rows = rows.withColumn("set_key", F.xxhash64("label", "vector"))
    good = rows.where("vector is not null")
    nodes = good.groupBy("set_key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")
    )
    nodes = stored(spark, nodes.withColumnRenamed("set_key", "node").withColumn("size", F.size("vector")), "vectors")

    assigned = nodes.select("node", "vector", "size").mapInArrow(_assign, "node long, table int, bucket long")
    assigned = assigned.join(nodes.select("node", "label", "size"), "node").withColumn("key", F.xxhash64("table", "bucket", "label", "size"))
    n = F.count("*").over(Window.partitionBy("key"))
    shared = assigned.select("node", "table", "key", n.alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    shared = shared.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    shared = shared.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = F.when(F.col("blocks") > 1, F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).otherwise(F.col("key"))
    shared = shared.select("node", "table", "own", (F.col("own") == F.col("other")).alias("one_block"), key.alias("key"))
    grouped = shared.join(nodes.select("node", "copies", "vector"), "node").repartition("key").sortWithinPartitions("key", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch["key"].to_numpy()
            cut = int(np.searchsorted(keys == keys[-1], True)) if len(keys) else 0
            if cut or (held and len(keys) and held[-1]["key"][-1].as_py() != keys[0]):
                yield from _by_size(pa.Table.from_batches([*held, batch.slice(0, cut)]), least)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from _by_size(pa.Table.from_batches(held), least)

    found = stored(spark, grouped.mapInArrow(compare, "node long, links long, head long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    heads = connected_components(spark, found.select("node", "head"))
    groups = nodes.join(links, "node", "left").join(heads, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least_id = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(least_id, "component").select(F.col("node").alias("set_key"), "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    result = good.select("vec_id", "set_key").join(groups, "set_key").select("vec_id", "n_links", "component_id")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _by_size(rows: pa.Table, least: float) -> Iterator[pa.RecordBatch]:
    """Groups of one vector length at a time; a key's vectors all have the same."""
    if rows.num_rows:
        sizes = np.diff(rows["vector"].combine_chunks().offsets.to_numpy())
        for size in np.unique(sizes):
            yield _linked(rows.filter(pa.array(sizes == size)) if (sizes != size).any() else rows, least)
