"""Packing of tokenised documents into fixed-length training sequences.

The number of sequences is minimised by the configuration linear program over the histogram of piece
lengths: one variable for each way of filling a sequence. It is solved by multiplicative weights, whose
pricing step is an unbounded knapsack, and rounded. The histogram has at most one entry per length, so
the program has the same size for any corpus.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from gridhouse.llm.storage import stored

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
RANK_GROUPS = 256
_MAX_CACHED_WORDS = 100_000  # about 10 MB in each worker
_SUFFIX = "</w>"
_END = "\U0010fffd"  # stands for the end of a word; not in _PLAIN
_PLAIN = regex.compile(r"[\t-\r -~\u00a0-\u012f\u0131-\u017f]+")  # letters that have no combined or special lower-case forms
#: Space, letter, number or other, for the characters of _PLAIN.
_KIND = np.array([0 if regex.match(r"\s", c) else 1 if regex.match(r"\p{L}", c) else 2 if regex.match(r"\p{N}", c) else 3 for c in map(chr, range(0x180))], np.uint8)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: White space for Python's str.split, but text for the tokenizer.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _part_cuts(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of a lower-cased text, which are white space, and where one part follows another.

    Parts are those of the tokenizer: runs of letters, single numbers, and runs of other characters; an
    apostrophe that begins a part takes the rest of a contraction with it.
    """
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = _KIND[chars]
    cut = np.zeros(len(chars) + 1, bool)
    cut[1:-1] = ((kind[1:] != kind[:-1]) | (kind[1:] == 2)) & (kind[1:] > 0) & (kind[:-1] > 0)
    for at in np.flatnonzero(chars == 39).tolist() if "'" in text else ():
        if at == 0 or kind[at - 1] != 3:
            for rest in _CONTRACTIONS:
                if text.startswith(rest, at + 1):
                    end = at + 1 + len(rest)
                    cut[at + 1], cut[end] = False, end < len(chars) and kind[end] > 0
                    break
    return chars, kind == 0, np.flatnonzero(cut)


class WordEncoder:
    """Token ids, as little-endian 32-bit bytes, under a lower-casing BPE tokenizer with word ends.

    Such a tokenizer never joins text across white space, so a text's ids are those of its words in
    order, and frequent words are kept once encoded. The merges run through ``tiktoken``, which is several times faster and takes the same
    vocabulary as ranks when the word end is written as a character of its own; words with rare
    characters, and special tokens, go through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model["end_of_word_suffix"] != _SUFFIX:
            raise ValueError(f"{tokenizer_file} isn't a tokenizer with word ends {_SUFFIX}")
        letters = {c: bytes([b]) for b, c in _byte_letters().items()}

        def raw(token: str) -> bytes:
            body = token.removesuffix(_SUFFIX)
            return b"".join(letters[c] for c in body) + _END.encode() * (body != token)

        end = _END.encode()
        ranked = [bytes([b]) for b in range(256)] + [end[:k] for k in range(2, len(end) + 1)]
        ranked += [bytes([b]) + end for b in range(256)]
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            ranked.append(raw(left) + raw(right))
        ranks = {token: k for k, token in enumerate(dict.fromkeys(ranked))}
        self._bpe = tiktoken.Encoding("words", pat_str=r"[^ ]+", mergeable_ranks=ranks, special_tokens={})
        ids = {raw(t): i for t, i in model["vocab"].items() if not t.startswith("<|")}
        self._ids = np.array([ids.get(t, 0) for t in ranks], "<u4")
        self._is_end = np.array([t.endswith(end) for t in ranks])
        self._known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode plain words in one call: each part goes to the merges as a word of its own."""
        chars, space, cuts = _part_cuts(" ".join(words).lower())
        gaps = np.flatnonzero(space)
        at = np.concatenate([cuts, cuts, gaps, [len(chars)]])
        marks = np.full(len(at), ord(_END), np.uint32)
        marks[len(cuts) : 2 * len(cuts)] = 32
        ranks = np.array(self._bpe.encode_ordinary(np.insert(chars, at, marks).tobytes().decode("utf-32-le")))
        parts = 1 + np.bincount(np.searchsorted(gaps, cuts), minlength=len(words))
        ends = 4 * (np.flatnonzero(self._is_end[ranks])[np.cumsum(parts) - 1] + 1)
        ids, start = self._ids[ranks].tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self._known[word] = ids[start:end]
            start = end

    def encode(self, text: str) -> bytes:
        if any(s in text for s in _SEPARATORS):
            return self._whole(text)
        words, known = text.split(), self._known
        distinct = set(words)
        if new := [word for word in distinct if word not in known]:
            if len(known) + len(new) > _MAX_CACHED_WORDS:
                known.clear()
                new = list(distinct)
            if not (_PLAIN.fullmatch(text) and "<|" not in text):
                rare = [word for word in new if "<|" in word or not _PLAIN.fullmatch(word)]
                known.update((word, self._whole(word)) for word in rare)
                new = [word for word in new if word not in known]
            if new:
                self._learn(new)
        return b"".join(map(known.__getitem__, words))


def _byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: printable ones are themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Each document's ids, closed by id 0 and cut into pieces of at most ``length``.

    Returns doc_id, piece, start, length and ids_crc32. A null text counts as empty: one piece of one id.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_fill(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack over lengths 1 to capacity: the best value for each size, and its last length."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        values = value[size - 1 :: -1][:size] + prices[1 : size + 1]
        k = int(np.argmax(values))
        if values[k] > value[size - 1]:
            value[size], last[size] = values[k], k + 1
        else:
            value[size] = value[size - 1]
    return value, last


def _fill(last: np.ndarray, size: int) -> list[int]:
    lengths = []
    while size > 0:
        if last[size]:
            lengths.append(int(last[size]))
            size -= int(last[size])
        else:
            size -= 1
    return lengths


def solve_configurations(histogram: dict[int, int], capacity: int, rounds: int = 120) -> dict[tuple[int, ...], float]:
    """How often to use each filling, as fractions, so that (nearly) every piece is covered and none twice.

    Multiplicative weights: a length costs its share of the capacity times a weight that falls as the
    length is covered. Each round prices fillings with one knapsack, which gives the best filling around
    every length, and uses those worth nearly as much as the best of all, each until one of its lengths
    is used up for the round. ``round_configurations`` places the small remainder.
    """
    need = np.zeros(capacity + 1)
    for length, n in histogram.items():
        need[length] = n
    left, used = need.copy(), Counter()
    for step in range(rounds):
        present = np.flatnonzero(left > 1e-9)
        if not len(present):
            break
        weights = np.exp(0.2 * (left[present] / need[present] - 1))
        prices = np.full(capacity + 1, -1.0)
        prices[present] = present / capacity * weights
        value, last = _best_fill(prices, capacity)
        worth = prices[present] + value[capacity - present]
        quota = left / (1 + (rounds - step) // 20)
        for length in present[worth >= 0.8 * value[capacity]][::-1].tolist():
            if quota[length] <= 1e-9:
                continue
            filling = tuple(sorted([length, *_fill(last, capacity - length)], reverse=True))
            counts = Counter(filling)
            times = min(quota[x] / n for x, n in counts.items())
            if times > 1e-9:
                used[filling] += times
                for x, n in counts.items():
                    quota[x] -= n * times
                    left[x] -= n * times
    return used


def round_configurations(histogram: dict[int, int], solution: dict[tuple[int, ...], float], capacity: int) -> Counter:
    """Whole sequences that hold every piece exactly once, from a fractional solution.

    Fillings keep the whole part of their use, and the fractions left are carried on from one filling to
    the next; pieces that no filling has room left for go, longest first, where they fit best.
    """
    left, plan, carried = Counter(histogram), Counter(), 0.0
    for filling, times in sorted(solution.items(), key=lambda x: (-x[0][0], x[0])):
        carried += times
        use = int(carried)
        if use:
            use = min([use, *(left[x] // n for x, n in Counter(filling).items())])
        if use:
            plan[filling] += use
            left.subtract(dict.fromkeys(filling, 0) | {x: n * use for x, n in Counter(filling).items()})
        carried = min(carried - use, 1.0)
    _best_fit(left, plan, capacity)
    return plan


def _best_fit(left: Counter, plan: Counter, capacity: int) -> None:
    """Add sequences for the pieces in ``left`` to ``plan``: longest first, each in the least gap that has room.

    Equal sequences are filled together, so the work depends on the number of lengths, not of pieces.
    """
    open_fillings: dict[int, Counter] = {}  # how many sequences have each filling, by the gap they leave
    gaps: list[int] = []
    for length in sorted((x for x, n in left.items() if n > 0), reverse=True):
        n = left[length]
        while n:
            k = bisect_left(gaps, length)
            gap = gaps[k] if k < len(gaps) else capacity
            filling, times = open_fillings[gap].popitem() if k < len(gaps) else ((), n)
            each = min(gap // length, n)
            use = min(times, n // each)
            if k < len(gaps):
                if times > use:
                    open_fillings[gap][filling] = times - use
                elif not open_fillings[gap]:
                    del open_fillings[gap], gaps[k]
            n -= each * use
            filling += (length,) * each
            if rest := gap - each * length:
                if rest not in open_fillings:
                    open_fillings[rest] = Counter()
                    insort(gaps, rest)
                open_fillings[rest][filling] += use
            else:
                plan[filling] += use
    for fillings in open_fillings.values():
        plan.update(fillings)


def _slots(plan: Counter) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go, by their rank: (key, first sequence, repeats, offset)."""
    ranks, rows, sequence = Counter(), [], 0
    for filling, times in sorted(plan.items(), reverse=True):
        offset = 0
        for length, repeats in sorted(Counter(filling).items(), reverse=True):
            rows.append((length << 44 | ranks[length], sequence, repeats, offset))
            ranks[length] += repeats * times
            offset += length * repeats
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each, so that sequences are full without gaps.

    Only the histogram of lengths, at most ``capacity`` rows, comes to the driver. Pieces get their place
    by their rank among those of equal length; ranks are counted in hashed groups, so a length that many
    pieces share is spread over tasks.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    whole = histogram.pop(capacity, 0)
    plan = round_configurations(histogram, solve_configurations(histogram, capacity), capacity)
    if whole:
        plan[(capacity,)] += whole
    keys, sequences, repeats, offsets = _slots(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            slot = np.searchsorted(keys, length << 44 | rank, "right") - 1
            turn = (length << 44 | rank) - keys[slot]
            columns = [c for c, n in zip(batch.columns, batch.schema.names, strict=True) if n != "_rank"]
            columns += [pa.array(sequences[slot] + turn // repeats[slot]), pa.array(offsets[slot] + length * (turn % repeats[slot]))]
            yield pa.record_batch(columns, names=[*(n for n in batch.schema.names if n != "_rank"), "sequence_id", "offset"])

    order = ["doc_id", "piece", "start", "ids_crc32"]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    base = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    base = base.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order))
    ranked = grouped.withColumn("_own", own).join(base, ["length", "_group"])
    ranked = ranked.select(*pieces.columns, (F.col("_base") + F.col("_own") - 1).alias("_rank"))
    kinds = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack the pieces; see ``token_pieces`` and ``pack_pieces``.

    Repeated rows are packed as often as they occur, other columns are ignored, and an empty table gives
    no sequences.
    """
    return pack_pieces(spark, stored(spark, token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
