"""URL filter: host and path rules, and for other URLs two character language models.

One model learns from the URLs that rules accept, one from those they reject. They are Markov models of
variable order: each character is predicted from the three before it, backed off to fewer. A URL's score is
the difference of its log-likelihoods per character; the cut lies between the scores of both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.wordhash import mix

ORDER = 3
SLOTS = 2**16  # for each order, of contexts and of contexts with their next character
STRENGTH = 4.0  # characters' worth of trust in the next lower order
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), _CAPITALS, _CAPITALS.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule, written host/path, that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _slots(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of each URL, its context's and its own slot in every order; and the URL it is in."""
    texts = urls.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64) if data is not None and data.size else np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    context, contexts, grams = np.zeros(len(data), np.uint64), [], []
    for order in range(ORDER + 1):
        if order:
            before = np.zeros(len(data), np.uint64)
            before[order:] = data[:-order] + np.uint64(1)
            context = context * np.uint64(257) + np.where(place >= order, before, np.uint64(0))
        base = np.uint64(2 * order * SLOTS)
        seed = mix(context + np.uint64(order << 40))
        contexts.append(seed % np.uint64(SLOTS) + base)
        grams.append(mix(seed + data + np.uint64(1)) % np.uint64(SLOTS) + base + np.uint64(SLOTS))
    return np.array(contexts, np.int64), np.array(grams, np.int64), owner


def count_characters(urls: DataFrame) -> np.ndarray:
    """Counts over all rows of (url, verdict): one row of slots for ``allow`` and one for ``block``.

    Tasks add up their own counts first, so what is shuffled and returned has at most one number per slot.
    """
    size = 2 * (ORDER + 1) * SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * size, np.int64)
        for batch in batches:
            contexts, grams, owner = _slots(batch["url"])
            blocked = (batch["blocked"].to_numpy(zero_copy_only=False).astype(np.int64) * size)[owner]
            total += np.bincount((np.concatenate([contexts, grams]) + blocked).ravel(), minlength=2 * size)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["slot", "n"])

    rows = urls.select("url", (F.col("verdict") == "block").alias("blocked")).mapInArrow(count, "slot long, n long")
    sums = rows.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * size)
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return counts.reshape(2, size)


def likelihood_difference(url: Column | str, counts: np.ndarray) -> Column:
    """Log-likelihood per character under ``allow`` less that under ``block``; 0 for null and empty URLs."""
    counts = counts.astype(np.float32)

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        contexts, grams, owner = _slots(urls)
        logs = []
        for own in counts:
            chance = np.full(len(owner), 1 / 256)
            for context, gram in zip(contexts, grams, strict=True):
                chance = (own[gram] + STRENGTH * chance) / (np.maximum(own[context], own[gram]) + STRENGTH)
            logs.append(np.log(chance))
        n = np.bincount(owner, minlength=len(urls))
        return pa.array(np.bincount(owner, logs[0] - logs[1], len(urls)) / np.maximum(n, 1), pa.float64())

    return score(url)


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` (url and any other columns) with host, path, rule, score and verdict.

    URLs that no rule fits are blocked if their score is below the cut. If no URL is accepted or none is
    rejected by a rule there is nothing to tell apart, and the others are allowed.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    pages = pages.withColumns({"rule": rule, "verdict": verdict})
    known = pages.where("rule is not null").select("url", "verdict")
    scored = pages.withColumn("score", likelihood_difference("url", counts := count_characters(known)))
    spread = {
        r.verdict: (r.mean, r.spread or 0.0)
        for r in known.select("verdict", likelihood_difference("url", counts).alias("score"))
        .groupBy("verdict").agg(F.mean("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()
    }
    cut = float("-inf")
    if len(spread) == 2:
        (good, wide), (bad, narrow) = spread["allow"], spread["block"]
        share = (narrow + 1e-9) / (wide + narrow + 2e-9)
        cut = bad + (good - bad) * share
    other = F.when(F.col("score") < cut, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", other))
