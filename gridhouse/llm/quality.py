"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.wordhash import Words, mix, split_words

BUCKETS = 2**18
TRAINING_ROWS = 8_000  # most labelled texts that a model is fitted on
SHARDS = 2
_REPEAT = np.uint64(0x5265706561746564)

# Letters and digits by class, other ASCII as they are; bytes above 127 count as small letters.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[128:] = ord("a")


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram and the text it belongs to.

    N-grams are single words, pairs of neighbours (a word said twice in a row is one n-gram whatever the
    word), and single and paired word shapes: a word's first two and last two characters by class.
    The shapes let n-grams of unseen words count.
    """
    h, owner = words.hashes, words.owner()
    if not len(h):
        return np.zeros(0, np.int64), owner
    last = words.ends - 1
    shape = _SHAPE[words.data[words.starts]]
    for at in (np.minimum(words.starts + 1, last), np.maximum(last - 1, words.starts), last):
        shape = shape * np.uint64(256) + _SHAPE[words.data[at]]
    shape = mix(shape + np.uint64(1))
    same = owner[1:] == owner[:-1]
    pairs = np.where(h[1:] == h[:-1], _REPEAT, mix(h[:-1] * np.uint64(3) + h[1:]))[same]
    shape_pairs = mix(shape[:-1] * np.uint64(5) + shape[1:])[same]
    grams = np.concatenate([h, shape, pairs, shape_pairs])
    return (mix(grams) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner, owner[1:][same], owner[1:][same]])


def _vectors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of unit length: (text, bucket, value), sorted by text."""
    buckets, owner = _features(words)
    keys, counts = np.unique(owner * BUCKETS + buckets, return_counts=True)
    owner, buckets = keys // BUCKETS, keys % BUCKETS
    values = np.sqrt(counts.astype(np.float64))
    norm = np.sqrt(np.bincount(owner, values**2, minlength=words.n_texts))
    return owner, buckets, values / norm[owner]


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.02
    epochs: int = 8


def train_shard(texts: pa.Array, labels: np.ndarray, settings: FtrlSettings = FtrlSettings()) -> np.ndarray:
    """Weights (the last is the intercept) after FTRL-proximal passes over some labelled texts."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rows = []
    for words in split_words(texts):
        owner, buckets, values = _vectors(words)
        cuts = np.searchsorted(owner, np.arange(words.n_texts + 1))
        for k in range(words.n_texts):
            own = slice(cuts[k], cuts[k + 1])
            rows.append((np.append(buckets[own], BUCKETS), np.append(values[own], 1.0).astype(np.float32)))

    def weights(at):
        return np.where(
            np.abs(z[at]) <= settings.l1,
            0.0,
            (np.sign(z[at]) * settings.l1 - z[at]) / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2),
        )

    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(settings.epochs):
        for k in order.permutation(len(rows)):
            at, x = rows[k]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[k]) * x
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(slice(None))


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; a null or empty one gets the intercept's."""
    scores = np.full(len(texts), weights[BUCKETS])
    for words in split_words(texts):
        owner, buckets, values = _vectors(words)
        dots = np.bincount(owner, weights[buckets] * values, minlength=words.n_texts)
        scores[words.first_row : words.first_row + words.n_texts] += dots
    return 1 / (1 + np.exp(-np.clip(scores, -35, 35)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on up to ``training_rows`` labelled documents, spread over the ids by a hash.

    ``docs`` has doc_id and text, ``labels`` doc_id and a 0/1 ``label``. Rows with a null id or label teach
    nothing. The sample is cut into ``SHARDS`` parts whose models are trained in parallel and averaged;
    without any labelled text all weights are 0, so every score is 0.5.
    """
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(SHARDS)))

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        weights = train_shard(table["text"].combine_chunks(), table["label"].to_numpy())
        weights = np.append(weights, 1.0)  # counts the shards that had rows
        at = np.flatnonzero(weights)
        return pa.table({"at": pa.array(at, pa.int64()), "weight": pa.array(weights[at], pa.float64())})

    parts = rows.groupBy("shard").applyInArrow(train, "at long, weight double")
    total = parts.groupBy("at").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros(BUCKETS + 2)
    weights[total["at"].to_numpy()] = total["weight"].to_numpy()
    return weights[:-1] / max(1.0, weights[-1])


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """Score column in [0, 1] for a text column: higher means that label 1 is likelier."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, weights), pa.float64())

    return score(text)
