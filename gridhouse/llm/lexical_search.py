"""Ranked search of documents for words, by an index whose strata hold documents of equal length class.

A document's score depends on its length only through its normaliser. Documents of one normaliser form a stratum,
in which the impact of a term is one number per term frequency. The highest impacts of a stratum bound what any of
its documents can score, so strata are visited from the highest bound down and skipped once they can't reach a
query's best results. Every task indexes and searches its own documents; only its best results are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.llm.storage import stored

#: Queries are searched in blocks of about this many items and characters, which bound what a task holds of them.
BLOCK_ITEMS = 200
BLOCK_CHARS = 200_000
DOCS_AT_ONCE = 1024

# ASCII letters and digits and all bytes of other characters make terms; A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_POSTINGS = "doc_id long, n long, terms array<int>, tfs array<int>"
_FOUND = "item long, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def search_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank, doc_id, score; equal scores by ascending doc_id.

    Rows without an id are left out on both sides. Of items that share an id the least text counts; documents that
    share one are ranked each. Null and empty texts have no terms and neither find anything nor are found.
    """
    queries = items.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text")).where("text is not null")
    size = queries.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    blocks = max(1, math.ceil(size["items"] / BLOCK_ITEMS), math.ceil(size["chars"] / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    known = docs.where("doc_id is not null").select("doc_id", "text")
    found = [_search_block(spark, known, queries.where(block == b), top) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _search_block(spark: SparkSession, docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    counts = {row["item_id"]: Counter(terms_of(row["text"].encode())) for row in queries.collect()}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts.values())))}
    postings = stored(spark, docs.mapInArrow(lambda batches: _postings(batches, vocabulary), _POSTINGS), "postings")
    total = postings.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())

    ids = list(counts)
    weights = np.zeros((len(vocabulary), len(ids)), np.int64)
    for column, item in enumerate(ids):
        for term, repeats in counts[item].items():
            held = holders.get(vocabulary[term], 0)
            weights[vocabulary[term], column] = repeats * math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * held + 1)))
    search = _Search(ids, weights, total["docs"], total["terms"], top)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = postings.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def _postings(batches: Iterable[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document with terms: their number, and those of the vocabulary with their frequencies."""
    for batch in batches:
        ids, lengths, terms, tfs = [], [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = terms_of(text.as_buffer().to_pybytes()) if text.is_valid else []
            if words:
                held = Counter(filter(vocabulary.__contains__, words))
                ids.append(doc_id)
                lengths.append(len(words))
                terms.append([vocabulary[w] for w in held])
                tfs.append(list(held.values()))
        columns = [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "tfs"])


class _Search:
    """Searches one task's postings for all items of a block."""

    def __init__(self, ids: list[int], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
        self.ids, self.n_docs, self.n_terms, self.top = ids, n_docs, n_terms, top
        # An impact is below 1,000,001. Sums of whole numbers below 2**53 are exact as doubles, which multiply faster.
        exact = not weights.size or int(weights.sum(axis=0).max()) * 1_000_001 < 2**53
        self.weights = weights.astype(np.float64) if exact else weights

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(self.ids)  # scores and documents of each item
        least = np.ones(len(self.ids), np.int64)  # what a document must score to enter them
        for batch in batches:
            self._visit(batch, best, least)
        items = np.repeat(np.array(self.ids, np.int64), [len(scores) for scores, _ in best])
        columns = [np.concatenate([none, *(pair[k] for pair in best)]) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (items, *columns)], ["item", "doc_id", "score"])

    def _visit(self, batch: pa.RecordBatch, best: list, least: np.ndarray) -> None:
        n = batch.column("n").to_numpy()
        norms = 75 + 25 * n * self.n_docs // self.n_terms
        terms = batch.column("terms").flatten().to_numpy()
        if not len(terms):
            return
        tfs = batch.column("tfs").flatten().to_numpy().astype(np.int64)
        by_norm = np.argsort(norms, kind="stable")
        place = np.empty(len(n), np.int64)
        place[by_norm] = np.arange(len(n))
        owner = place[np.repeat(np.arange(len(n)), batch.column("terms").value_lengths().to_numpy())]
        order = np.argsort(owner, kind="stable")
        owner, terms, tfs = owner[order], terms[order], tfs[order]
        doc_ids, norms = batch.column("doc_id").to_numpy()[by_norm], norms[by_norm]
        edges = np.append(np.flatnonzero(np.diff(norms, prepend=-1)), len(norms))

        strata = []
        for first, end in zip(edges[:-1], edges[1:]):
            a, b = np.searchsorted(owner, [first, end])
            if a == b:
                continue
            frequencies, which = np.unique(tfs[a:b], return_inverse=True)
            impacts = (1_000_000_000 * frequencies // (1000 * frequencies + 12 * norms[first]))[which]
            held, column = np.unique(terms[a:b], return_inverse=True)
            highest = np.zeros(len(held), np.int64)
            np.maximum.at(highest, column, impacts)
            strata.append((highest.astype(self.weights.dtype) @ self.weights[held], doc_ids[first:end], owner[a:b] - first, held, column, impacts))
        for bound, ids, rows, held, columns, impacts in sorted(strata, key=lambda s: -s[0].max()):
            open_items = np.flatnonzero(bound >= least)
            if not len(open_items):
                continue
            weights = self.weights[np.ix_(held, open_items)]
            for start in range(0, len(ids), DOCS_AT_ONCE):
                a, b = np.searchsorted(rows, [start, start + DOCS_AT_ONCE])
                dense = np.zeros((min(DOCS_AT_ONCE, len(ids) - start), len(held)), self.weights.dtype)
                dense[rows[a:b] - start, columns[a:b]] = impacts[a:b]
                scores = (dense @ weights).astype(np.int64)
                for k in np.flatnonzero(scores.max(axis=0) >= least[open_items]):
                    item = open_items[k]
                    enter = np.flatnonzero(scores[:, k] >= least[item])
                    joined = np.concatenate([best[item][0], scores[enter, k]]), np.concatenate([best[item][1], ids[start + enter]])
                    keep = np.lexsort((joined[1], -joined[0]))[: self.top]
                    best[item] = joined[0][keep], joined[1][keep]
                    if len(keep) == self.top:
                        least[item] = best[item][0][-1]
