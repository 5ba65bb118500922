"""Exact Jaccard similarity join on word shingles with PartEnum signatures.

Two sets whose Jaccard similarity is at least t, the larger of size r, differ in at most
k = 2r(1 - t)/(1 + t) shingles. If the shingles are dealt by hash into k + 1 parts, one part is the same in
both. So the sets of a band of sizes, cut by the band's largest k, share the hash of a whole part: their
signature. A set signs for its own band and the next, since its partners are in the same or a neighbouring
band. Equal sets are joined first, and signatures only pair up different sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridhouse.llm.components import connected_components
from gridhouse.llm.storage import stored
from gridhouse.llm.wordhash import mix, shingles, split_words

SMALL_GROUP = 16  # most sets with one signature that are compared as rows; larger groups go in blocks
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 1_000  # a pair of blocks is compared in a matrix of twice as many rows and columns
BUCKET_SIGNATURES = 250_000  # that one task looks through at a time
PACKED_SIGNATURES = 1_000_000  # that a task gathers before it sends them on
_SIGN = np.dtype([("code", "<u4"), ("low", "<u4"), ("high", "u1")])  # 32 bits of a signature, 40 of a set key
_SHORT_KEY = 2**40 - 1
BROADCAST_ROWS = 100_000  # most keys of 8 bytes that are sent to every executor


def _bands(percent: int, largest: int) -> np.ndarray:
    """Lower ends of the size bands, two past ``largest``; linked sets are at most one band apart."""
    ends = [1]
    while len(ends) < 3 or ends[-3] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    return np.array(ends, np.int64)


def _signatures(hashes: np.ndarray, owners: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, set) for sets given by their shingles' hashes and owners.

    There are some parts to spare, so one more than those agree. They are all empty only if each set has as
    many empty parts: only then do empty parts sign, which keeps them from drawing unlike sets together.
    """
    ends, result = _bands(percent, int(sizes.max(initial=1))), []
    for step in (0, 1):
        band = np.maximum(np.searchsorted(ends, sizes, "right") - 1, 0) + step
        differ = 2 * (ends[band + 1] - 1) * (100 - percent) // (100 + percent)
        spare = 2 + differ // 20
        parts = np.where((sizes > 0) & (differ > 0), differ + 1 + spare, 0)  # sets that can't differ only link if equal
        first = np.concatenate([[0], np.cumsum(parts)])
        mine = parts[owners] > 0
        own, h = owners[mine], hashes[mine]
        cell = first[own] + (mix(h + np.uint64(17)) % parts[own].astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
        np.add.at(sums, cell, mix(h))
        filled[cell] = True
        who = np.repeat(np.arange(len(sizes)), parts)
        use = filled | (np.bincount(who, ~filled, len(sizes)) > spare)[who]
        part = np.arange(first[-1]) - first[who]
        salt = mix(part.astype(np.uint64) * np.uint64(4096) + band[who].astype(np.uint64))
        result.append((mix(sums + salt)[use], who[use]))
    return np.concatenate([r[0] for r in result]), np.concatenate([r[1] for r in result])


def _each_text(batches: Iterator[pa.RecordBatch], size: int):
    """(row keys, shingles, owners, set sizes, set keys) for chunks of texts."""
    for batch in batches:
        keys = batch["row_key"].to_numpy()
        for words in split_words(batch["text"]):
            hashes, owners = shingles(words, size)
            sizes = np.bincount(owners, minlength=words.n_texts)
            sums = np.zeros(words.n_texts, np.uint64)
            has = np.flatnonzero(sizes)
            if len(has):
                sums[has] = np.add.reduceat(mix(hashes ^ np.uint64(0xABCDEF)), np.searchsorted(owners, has))
            yield keys[words.first_row : words.first_row + words.n_texts], hashes, owners, sizes, mix(sums + sizes.astype(np.uint64)).view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")


def _bins(hashes: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """How many shingles of each set fall into each hash bin; a set has a power of two of them, about n / 6."""
    bins = 1 << np.maximum(np.ceil(np.log2(np.maximum(sizes, 1) / 8)), 0).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(bins)])
    cell = first[owners] + (hashes >> np.uint64(8)).astype(np.int64) % bins[owners]
    counts = np.minimum(np.bincount(cell, minlength=first[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(counts)])


def _may_link(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two sets can reach the similarity: they share at most the lesser count of each bin."""
    x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
    n = min(len(x), len(y))
    x, y = x.reshape(-1, n).sum(axis=0), y.reshape(-1, n).sum(axis=0)
    most, total = np.minimum(x, y).sum(), x.sum() + y.sum()
    return max(x.max(), y.max()) >= 255 or most * 100 >= (total - most) * percent


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, row_key, n_shingles, set_key, which equal shingle sets share, and bins, for every document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for keys, hashes, owners, sizes, set_keys in _each_text([batch], size):
                ids = batch["doc_id"].slice(at, len(keys))
                at += len(keys)
                columns = [ids, pa.array(keys), pa.array(sizes), pa.array(set_keys), _bins(hashes, owners, sizes)]
                yield pa.record_batch(columns, names=["doc_id", "row_key", "n_shingles", "set_key", "bins"])

    return _keyed(docs).mapInArrow(sets, "doc_id long, row_key long, n_shingles long, set_key long, bins binary")


def _shared_signatures(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """(signature, pivot, short_key) for signatures of several sets; the pivot is the least short key among them.

    Nearly all signatures belong to one set only, so they travel packed, 9 bytes each, in buckets by signature. Sets
    are known by 40 bits of their key here. A task signs for equal sets once, so copies don't pile up.
    """

    def packed(codes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        bucket = ((codes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        signs = np.empty(len(codes), _SIGN)
        signs["code"], signs["low"], signs["high"] = codes[order], keys[order], keys[order] >> np.uint64(32)
        bucket = bucket[order]
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = (np.append(first, len(signs)) * _SIGN.itemsize).astype(np.int32)
        binary = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(signs.tobytes())])
        return pa.record_batch([pa.array(bucket[first]), binary], names=["bucket", "signs"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for _, hashes, owners, sizes, set_keys in _each_text(batches, size):
            new = np.array([k not in seen and not seen.add(k) for k in set_keys.tolist()], bool)
            if len(seen) > 500_000:
                seen.clear()
            mine = new[owners]
            signatures, who = _signatures(hashes[mine], owners[mine], np.where(new, sizes, 0), percent)
            if len(signatures):
                waiting.append((signatures, set_keys.view(np.uint64)[who]))
            if sum(len(codes) for codes, _ in waiting) >= PACKED_SIGNATURES:
                yield packed(*map(np.concatenate, zip(*waiting, strict=True)))
                waiting = []
        if waiting:
            yield packed(*map(np.concatenate, zip(*waiting, strict=True)))

    def shared(table: pa.Table) -> pa.Table:
        signs = np.frombuffer(b"".join(table["signs"].to_pylist()), _SIGN)
        codes, keys = signs["code"].astype(np.int64), signs["low"] + (signs["high"].astype(np.int64) << 32)
        order = np.argsort(codes)
        codes, keys = codes[order], keys[order]
        same = codes[1:] == codes[:-1]
        several = np.append(same, False) | np.append(False, same)
        codes, keys = codes[several], keys[several]
        order = np.lexsort((keys, codes))
        codes, keys = codes[order], keys[order]
        first = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
        new = first | np.append(True, keys[1:] != keys[:-1])[: len(codes)]
        codes, keys, first = codes[new], keys[new], np.flatnonzero(first[new])
        count = np.diff(np.append(first, len(codes)))
        pivots, use = np.repeat(keys[first], count), np.repeat(count > 1, count)
        signature = codes[use] + (table["bucket"][0].as_py() << 32)
        return pa.table({"signature": signature, "pivot": pivots[use], "short_key": keys[use]})

    signs = _keyed(docs).mapInArrow(sign, "bucket int, signs binary")
    return signs.groupBy("bucket").applyInArrow(shared, "signature long, pivot long, short_key long")


def _shingle_lists(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    lists: list[np.ndarray] = []
    for words in split_words(texts):
        hashes, owners = shingles(words, size)
        lists += np.split(hashes, np.searchsorted(owners, np.arange(1, words.n_texts)))
    return lists


def _small(df: DataFrame) -> DataFrame:
    """A stored table of keys, broadcast if its rows are counted to be few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


class _Comparison:
    """Compares sets of a corpus by their texts, which take less room than their shingles."""

    def __init__(self, spark: SparkSession, docs: DataFrame, sets: DataFrame, size: int, percent: int):
        self.spark, self.docs, self.size, self.percent = spark, docs, size, percent
        self.sets = stored(spark, sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.first("bins").alias("bins")), "distinct-sets")

    def texts(self, keys: DataFrame) -> DataFrame:
        """(set_key, text) for some set keys; equal sets have one text."""
        rows = _small(stored(self.spark, self.sets.join(keys, "set_key", "left_semi").select("row_key", "set_key"), "compared-rows"))
        docs = _keyed(self.docs).join(rows, "row_key").select("set_key", "text")
        texts = stored(self.spark, docs, "compared-texts")
        repeated = not texts.groupBy("set_key").count().where("count > 1").isEmpty()
        return texts.dropDuplicates(["set_key"]) if repeated else texts

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of set keys that reach the similarity."""
        percent = self.percent

        @F.arrow_udf("boolean")
        def may_link(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array([_may_link(x.as_py(), y.as_py(), percent) for x, y in zip(a, b, strict=True)], pa.bool_())

        bins = lambda k: self.sets.select(F.col("set_key").alias(k), F.col("bins").alias(f"bins_{k}"))
        pairs = pairs.join(bins("a"), "a").join(bins("b"), "b").where(may_link("bins_a", "bins_b")).select("a", "b")
        pairs = stored(self.spark, pairs, "likely-pairs")
        size = self.size

        @F.arrow_udf("boolean")
        def link(a: pa.Array, b: pa.Array) -> pa.Array:
            result = []
            for at in range(0, len(a), 128):
                for x, y in zip(_shingle_lists(a.slice(at, 128), size), _shingle_lists(b.slice(at, 128), size), strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    result.append(common * 100 >= (len(x) + len(y) - common) * percent)
            return pa.array(result, pa.bool_())

        texts = self.texts(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct())
        side = lambda k: texts.select(F.col("set_key").alias(k), F.col("text").alias(f"text_{k}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return stored(self.spark, both.where(link("text_a", "text_b")).select("a", "b"), "links")


def _likely_members(table: pa.Table, percent: int) -> pa.Table:
    """(members, set_key): the sets of a block whose bins allow a link to one of another component in it.

    ``members`` is a hash of them all, so blocks with the same sets become one.
    """
    bins = [np.frombuffer(b, np.uint8).astype(np.int32) for b in table["bins"].to_pylist()]
    n = min(map(len, bins))
    counts = np.array([b.reshape(-1, n).sum(axis=0) for b in bins])
    full = np.array([b.max() >= 255 for b in bins])
    totals, component = counts.sum(axis=1), table["component"].to_numpy()
    likely = np.zeros(len(bins), bool)
    for k in range(len(bins) - 1):
        most = np.minimum(counts[k], counts[k + 1 :]).sum(axis=1)
        near = most * 100 >= (totals[k] + totals[k + 1 :] - most) * percent
        near = (near | full[k] | full[k + 1 :]) & (component[k + 1 :] != component[k])
        likely[k + 1 :] |= near
        likely[k] |= near.any()
    keys = table["set_key"].to_numpy()[likely]
    members = np.bitwise_xor.reduce(mix(keys.view(np.uint64))).astype(np.int64)
    return pa.table({"members": np.full(len(keys), members), "set_key": keys})


def _link_block(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that connect the linked sets of one block: from each to the first of its component."""
    table = table.sort_by("set_key")
    keys, lists = table["set_key"].to_numpy(), _shingle_lists(table["text"].combine_chunks(), size)
    sizes = np.array([len(x) for x in lists])
    values, owner = np.concatenate(lists), np.repeat(np.arange(len(keys)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(keys), len(keys)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column.max(initial=-1)) + 1, 2048):
        own = slice(*np.searchsorted(column, [start, start + 2048]))
        part = np.zeros((len(keys), 2048), np.float32)
        part[owner[own], column[own] - start] = 1
        common += part @ part.T
    linked = common * 100 >= (sizes[:, None] + sizes[None, :] - common) * percent
    np.fill_diagonal(linked, True)
    label = np.arange(len(keys))
    while True:
        least = np.where(linked, label, len(keys)).min(axis=1)
        if (least == label).all():
            break
        label = least
    at = np.flatnonzero(label != np.arange(len(keys)))
    return pa.table({"a": keys[label[at]], "b": keys[at]})


def linked_sets(spark: SparkSession, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of set keys: the connected components of all links between different sets.

    The least set with a signature is its pivot. Each set is first compared with the pivot that it shares most
    signatures with, which settles most groups of near copies with one row for each copy. Only groups that this leaves in several components are compared
    further: small ones pair by pair, large ones in blocks inside tasks, which return spanning links only and
    leave out sets whose shingle counts rule out a link.
    """
    comparison = _Comparison(spark, docs, sets, size, percent)
    # A set has about 5 r (1 - t) / (1 + t) signatures.
    shingles_in_all = comparison.sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + shingles_in_all * 5 * (100 - percent) // (100 + percent) // BUCKET_SIGNATURES
    shared = stored(spark, _shared_signatures(docs, size, percent, buckets), "shared-signatures")

    votes = shared.where("short_key > pivot").groupBy("short_key", "pivot").agg(F.count("*").alias("n"))
    votes = votes.groupBy("short_key").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("pivot"))
    short_key = F.col("set_key").bitwiseAND(F.lit(_SHORT_KEY))
    name = lambda short, key: comparison.sets.select(short_key.alias(short), F.col("set_key").alias(key))
    named = votes.join(name("short_key", "x"), "short_key").join(name("pivot", "y"), "pivot")
    pairs = stored(spark, named.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")), "pivot-pairs")
    links = comparison.links(pairs)
    found = connected_components(spark, links).select(F.col("node").alias("set_key"), "component")

    same = Window.partitionBy("signature")
    nodes = comparison.sets.select("set_key", "n_shingles", short_key.alias("short_key")).join(found, "set_key", "left")
    rest = shared.drop("pivot").join(nodes.withColumn("component", F.coalesce("component", "set_key")), "short_key").drop("short_key")
    rest = rest.withColumns({
        "low": F.min("component").over(same), "high": F.max("component").over(same),
        "n": F.count("*").over(same), "total": F.sum("n_shingles").over(same),
        "members": F.bit_xor(F.xxhash64("set_key")).over(same),
    })
    # Near copies share many signatures: groups of the same sets are compared once.
    rest = rest.where("low < high").drop("low", "high", "signature", "n_shingles").withColumnRenamed("members", "signature").distinct()
    rest = stored(spark, rest, "open-groups")
    few = rest.where(F.col("n") <= SMALL_GROUP)
    left = few.select("signature", F.col("set_key").alias("a"), F.col("component").alias("ca"))
    right = few.select("signature", F.col("set_key").alias("b"), F.col("component").alias("cb"))
    more = left.join(right, "signature").where("a < b and ca <> cb").select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti")

    many = rest.where(F.col("n") > SMALL_GROUP)
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("n") / BLOCK_SETS)).cast("int")
    many = many.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    many = many.select("signature", "set_key", "component", "own", others.alias("other"))
    many = many.select("signature", "set_key", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    many = many.join(comparison.sets.select("set_key", "bins"), "set_key").groupBy("signature", "i", "j").applyInArrow(
        lambda table: _likely_members(table, percent), "members long, set_key long"
    )
    many = stored(spark, many.distinct(), "likely-members")
    texts = comparison.texts(many.select("set_key").distinct())
    in_blocks = many.join(texts, "set_key").groupBy("members").applyInArrow(
        lambda table: _link_block(table, size, percent), "a long, b long"
    )
    return connected_components(spark, links.union(comparison.links(more)).union(in_blocks))


def similar_documents(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, row_key, n_shingles and component_id for every document.

    Two documents are linked if the Jaccard similarity of their sets of ``size``-word shingles is at least
    ``percent`` / 100; ``component_id`` is the smallest doc_id that links lead to. A text with fewer words is
    one shingle; null and empty texts have none, link with nothing and keep their own id. Repeated rows are
    equal sets, a null doc_id links like any other, and other columns are ignored.
    """
    sets = stored(spark, shingle_sets(docs, size), "sets")
    components = linked_sets(spark, docs, sets, size, percent).select(F.col("node").alias("set_key"), "component")
    firsts = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    of_set = firsts.join(least, "component").select("set_key", "component_id")
    joined = sets.join(of_set, "set_key", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "row_key", "n_shingles", own.alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those linked to a document of a smaller id; the same row repeated counts as one document."""
    extra = similar_documents(spark, docs, size, percent).where("not doc_id <=> component_id").select(F.col("row_key").alias("_row_key"))
    extra = _small(stored(spark, extra.distinct(), "near-copies"))
    return docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(extra, "_row_key", "left_anti").drop("_row_key")
