"""Line deduplication by log templates.

Each line descends a tree of fixed depth: by its number of words, then by its leading words. In the leaf
it has one template with every word that holds a digit generalised, and, if it is long enough, four more
that each also generalise a quarter of the line after the leading words, so that variable fields such as
names fall away too. In shorter lines the words that vary are generalised: those that fewer lines of the leaf
have in that place. A template that recurs in unrelated documents is boilerplate: its line stays in the first
document that has it and is dropped from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm.keyfilter import mark_possible
from gridhouse.llm.storage import discard, stored
from gridhouse.llm.wordhash import Words, has_digit, mix, split_words

LEADING_WORDS = 2
QUARTERS = 4
FEW_WORDS = 3  # shorter lines may recur by chance
MIN_CONSTANT_WORDS = 8  # of a template with a generalised quarter
LONG_LINE_WORDS = 20
MIN_DOCUMENTS = 10
MIN_DOCUMENTS_LONG = 3  # long lines don't recur by chance
MIN_DOCUMENTS_WEAK = 30  # for lines of few words, and for short lines with generalised words
GROUP_LINES = 32  # dropped lines of some texts, whose codes of 16 bits go to every executor
MAX_GROUPS = 2**20  # about 130 MB; with more dropped lines groups grow, and more texts meet their own list
_FIELD = np.uint64(0x3C2A3E)
_ROWS = pa.schema([("row_key", pa.int64()), ("line", pa.int32()), ("template", pa.int64()), ("text_key", pa.int64()), ("needed", pa.int32()), ("whole", pa.bool_()), ("words", pa.list_(pa.int64()))])


def _line_templates(words: Words, keys: np.ndarray) -> pa.RecordBatch:
    owner = words.owner()
    breaks = np.flatnonzero(words.data == 10)
    before = np.searchsorted(breaks, words.offsets[:-1])
    line_of_word = np.searchsorted(breaks, words.starts) - before[owner]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (line_of_word[1:] != line_of_word[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(owner)))
    text, line = owner[first], line_of_word[first]

    place = np.arange(len(owner)) - np.repeat(first, length)
    rest = np.repeat(np.maximum(length - LEADING_WORDS, 1), length)
    part = np.where(place < LEADING_WORDS, 0, 1 + (place - LEADING_WORDS) * QUARTERS // rest)
    # A line of one or two numbers says nothing without them.
    digits = has_digit(words)
    only_numbers = np.logical_and.reduceat(digits, first) & (length < FEW_WORDS)
    fields = np.where(digits & ~np.repeat(only_numbers, length), _FIELD, words.hashes)
    tokens = mix(fields + mix(place.astype(np.uint64)))
    line_no = np.repeat(np.arange(len(first)), length)
    sums = np.zeros(len(first) * (QUARTERS + 1), np.uint64)
    cell = line_no * (QUARTERS + 1) + np.minimum(part, QUARTERS)
    edge = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    sums[cell[edge]] = np.add.reduceat(tokens, edge)
    sums = sums.reshape(-1, QUARTERS + 1)
    whole = mix(sums.sum(axis=1, dtype=np.uint64) + mix(length.astype(np.uint64)))

    # Copies of a text have the same key, whatever their ids.
    literal = mix(words.hashes + mix((line_of_word + 1).astype(np.uint64) * np.uint64(2**32) + place.astype(np.uint64)))
    begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    text_key = np.zeros(words.n_texts, np.uint64)
    text_key[owner[begin]] = np.add.reduceat(literal, begin)

    columns = []
    constant = length - (np.maximum(length - LEADING_WORDS, 1) + QUARTERS - 1) // QUARTERS
    needed = np.select([length >= LONG_LINE_WORDS, length >= FEW_WORDS], [MIN_DOCUMENTS_LONG, MIN_DOCUMENTS], MIN_DOCUMENTS_WEAK)
    short = (length >= FEW_WORDS) & (constant < MIN_CONSTANT_WORDS)
    for quarter in range(QUARTERS + 1):
        if quarter:
            use = constant >= MIN_CONSTANT_WORDS
            template = mix(sums.sum(axis=1, dtype=np.uint64) - sums[:, quarter] + mix(length.astype(np.uint64) * np.uint64(8) + np.uint64(quarter)))
        else:
            use, template = np.ones(len(length), bool), whole
        n_words = np.where(short, length, 0) * (quarter == 0)
        columns.append((keys[text[use]], line[use], template[use], text_key[text[use]], needed[use], np.full(use.sum(), quarter == 0), n_words[use]))
    key, line, template, text_key, needed, is_whole, n_words = (np.concatenate(x) for x in zip(*columns, strict=True))
    own_words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_words)), pa.int32()), pa.array(fields[np.repeat(short, length)].view(np.int64)))
    arrays = [pa.array(key), pa.array(line, pa.int32()), pa.array(template.view(np.int64)), pa.array(text_key.view(np.int64)), pa.array(needed, pa.int32()), pa.array(is_whole), own_words]
    return pa.record_batch(arrays, schema=_ROWS)


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["row_key"].to_numpy()
        for words in split_words(batch["text"]):
            if len(words.starts):
                yield _line_templates(words, keys[words.first_row :])


def _varied_templates(rows: DataFrame) -> DataFrame:
    """(whole, template): for templates of short lines, those with the words that vary generalised.

    Of a line's words, the ones that most lines of its leaf have in the same place are kept: any number of
    them that is more than half. So all lines that differ only in their variable words share a template.
    Leaves are taken with and without the leading words, which may vary themselves.
    """
    lines = rows.where("size(words) > 0").groupBy(F.col("template").alias("whole")).agg(F.count("*").alias("n"), F.first("words").alias("words"))
    leaves = F.array(F.lit(0).cast("long"), F.xxhash64(F.slice("words", 1, LEADING_WORDS)))
    words = lines.withColumns({"leaf": F.explode(leaves), "length": F.size("words")}).select("whole", "n", "leaf", "length", F.posexplode("words").alias("place", "word"))
    spot = ["leaf", "length", "place", "word"]
    common = words.groupBy(spot).agg(F.sum("n").alias("in_lines")).where(F.col("in_lines") >= MIN_DOCUMENTS_WEAK)
    ranked = (
        words.join(common, spot)
        .groupBy("whole", "n", "leaf", "length")
        .agg(F.reverse(F.array_sort(F.collect_list(F.struct("in_lines", "place", "word")))).alias("ranked"))
        .where("2 * size(ranked) > length")
    )
    kept = F.sequence(F.expr("length div 2 + 1").cast("int"), F.least(F.size("ranked"), F.col("length") - 1))
    constant = lambda k: F.array_sort(F.transform(F.slice("ranked", 1, k), lambda w: F.struct(w["place"], w["word"])))
    templates = ranked.select("whole", "n", F.explode(F.transform(kept, lambda k: F.xxhash64("length", constant(k)))).alias("template")).distinct()
    # One line that recurs as it is doesn't show that its words vary.
    varied = templates.groupBy("template").agg(F.sum(F.least("n", F.lit(MIN_DOCUMENTS - 1))).alias("n")).where(F.col("n") >= MIN_DOCUMENTS_WEAK)
    return templates.join(varied.select("template"), "template").select("whole", "template")


def recurring_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(row_key, lines): the numbers of the lines to drop from each text, for texts that have any.

    ``docs`` has doc_id and text; a row's key is a hash of both. A template recurs if documents with at
    least ``MIN_DOCUMENTS`` different contexts have it (``MIN_DOCUMENTS_LONG`` for long lines, and
    ``MIN_DOCUMENTS_WEAK`` for weak templates). The context of a text is one of its lines that don't recur, or
    the whole text if all do, so copies of one document count once.
    """
    keyed = docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    columns = "row_key long, line int, template long, text_key long, needed int, whole boolean, words array<long>"
    lines = stored(spark, keyed.mapInArrow(_templates, columns), "lines")
    varied = stored(spark, _varied_templates(lines), "varied-templates")
    short = lines.where("size(words) > 0").drop("whole").withColumnRenamed("template", "whole").join(varied, "whole")
    rows = lines.drop("whole", "words").unionByName(short.withColumn("needed", F.lit(MIN_DOCUMENTS_WEAK)).drop("whole", "words"))
    frequent = rows.groupBy("template", "needed").agg(F.count("*").alias("n")).where(F.col("n") >= F.col("needed"))
    frequent = stored(spark, frequent.select("template"), "frequent-templates")
    possible = mark_possible(rows, "template", frequent, "_possible").where("_possible").drop("_possible")
    hits = stored(spark, possible.join(frequent, "template"), "frequent-lines")
    own = lines.where("whole").join(hits.select("row_key", "line"), ["row_key", "line"], "left_anti").groupBy("row_key").agg(F.min("template").alias("own"))
    recurring = (
        hits.join(own, "row_key", "left")
        .groupBy("template", "needed", F.coalesce("own", "text_key").alias("context"))
        .agg(F.min("row_key").alias("keeper"))
        .groupBy("template", "needed")
        .agg(F.count("*").alias("n"), F.min("keeper").alias("keeper"))
        .where(F.col("n") >= F.col("needed"))
    )
    drops = hits.join(recurring.select("template", "keeper"), "template").where("row_key <> keeper")
    result = stored(spark, drops.groupBy("row_key").agg(F.collect_set("line").alias("lines")), "dropped-lines")
    discard(spark, lines)
    return result


def _with_dropped_lines(spark: SparkSession, docs: DataFrame, drops: DataFrame) -> DataFrame:
    """``docs``, which has _row_key, with _lines: the numbers of the lines to drop from each text, if any.

    Texts are large, so they stay where they are and short codes of the dropped lines go to them. A few other
    lines have such a code by chance; only texts with one of those are joined with their own list in ``drops``.
    """
    count = drops.agg(F.sum(F.size("_lines"))).first()[0] or 0
    group = F.pmod("_row_key", F.lit(min(MAX_GROUPS, 1 + count // GROUP_LINES))).alias("_group")
    code = lambda line: (F.pmod(F.xxhash64("_row_key", line), F.lit(2**16)) - 2**15).cast("short")
    codes = drops.select("_row_key", F.explode("_lines").alias("line")).groupBy(group).agg(F.collect_set(code(F.col("line"))).alias("_codes"))
    codes = stored(spark, codes, "line-codes")

    def coded(rows: DataFrame) -> DataFrame:
        numbers = F.sequence(F.lit(0), F.length("text") - F.length(F.replace("text", F.lit("\n"))))
        lines = F.filter(numbers, lambda k: F.array_contains("_codes", code(k)))
        return rows.withColumn("_group", group).join(F.broadcast(codes), "_group", "left").withColumn("_lines", lines).drop("_group", "_codes")

    found = stored(spark, coded(docs.select("_row_key", "text")).select("_row_key", "_lines"), "coded-lines")
    found = found.where("size(_lines) > 0").select("_row_key", F.col("_lines").alias("_found"))
    wrong = found.join(drops, "_row_key", "left").where(~F.col("_found").eqNullSafe(F.array_sort("_lines"))).select("_row_key")
    rows = mark_possible(docs, "_row_key", stored(spark, wrong.distinct(), "wrong-codes"), "_possible")
    listed = rows.where("_possible").join(drops, "_row_key", "left")
    return coded(rows.where("not _possible")).unionByName(listed).drop("_possible")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and n_lines and n_dropped counted.

    Null and empty texts stay as they are with 0 lines dropped, repeated rows are treated alike, other
    columns pass through, and columns named n_lines or n_dropped are replaced.
    """
    drops = recurring_lines(spark, docs).withColumnsRenamed({"row_key": "_row_key", "lines": "_lines"})
    rows = _with_dropped_lines(spark, docs.withColumn("_row_key", F.xxhash64("doc_id", "text")), drops)
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, k: ~F.array_contains("_lines", k)), "\n")
    return (
        rows.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
        .withColumn("n_dropped", F.coalesce(F.size("_lines"), F.lit(0)))
        .withColumn("text", F.when(F.size("_lines") > 0, kept).otherwise(F.col("text")))
        .drop("_row_key", "_lines")
    )
