"""Benchmark decontamination by question templates.

Numbers, units and names become typed placeholders, so a question asked again with other values keeps its
template. Windows of template words are joined by hash to find where an item may stand in a document; the
alignment is then checked word by word, where words put in or left out may shift the rest a little, and a
placeholder value that the item repeats must repeat there too. Placeholders alone show nothing: a window needs
a word of the item's own, and enough of the words that are no numbers must be found as well.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm.keyfilter import mark_possible
from gridhouse.llm.storage import stored

WINDOW = 5
MIN_SHARE = 0.6  # of an item's template words that a document must have in place
NEAR = 8  # words by which parts of one item may be shifted against each other
BROADCAST_ROWS = 100_000  # most rows of ids and hashes that are sent to every executor

#: Units that may follow a number.
UNITS = (
    "%|percent|km|m|cm|mm|miles?|feet|foot|ft|inch(?:es)?|kg|g|mg|grams?|pounds?|lbs?|tons?|lit(?:er|re)s?|l|ml|"
    "hours?|hrs?|h|minutes?|mins?|seconds?|secs?|s|days?|weeks?|months?|years?|dollars?|cents?|euros?|usd|eur|"
    "(?:kilo)?met(?:er|re)s?|kilograms?|degrees?|mph|kmh|kw|kwh|w|v"
)
# Repeats are possessive: others take stack for each part, and a list of some thousand numbers or names ends the executor.
_NUMBER = r"(?<![\p{L}\p{N}])\d+(?:[.,:/]\d+)*+"
#: Words that often begin a sentence and are no names.
_OPENERS = (
    "The|An?|If|In|On|At|By|To|Of|For|From|With|And|But|Or|So|Then|When|While|After|Before|How|What|Which|Who|Where|Why|"
    "He|She|It|They|We|You|His|Her|Its|Their|This|That|These|Those|There|Each|Every|All|Some|Is|Are|Does|Do|Did|Can|Find|Given|Let"
)
_CAPITALISED = rf"(?!(?:{_OPENERS})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}+"
#: Capitalised words, also at the start of a sentence.
_NAME = rf"(?<![\p{{L}}\p{{N}}]){_CAPITALISED}(?:\s{_CAPITALISED})*+"


def template_words(text: Column, names: bool = True) -> Column:
    """Lower-cased words of a text, with ``<n>``, ``<u>`` and ``<p>`` for numbers, their units, and ``names``."""
    marked = F.regexp_replace(F.regexp_replace(text, _NAME, "<p>") if names else text, _NUMBER, "<n>")
    marked = F.regexp_replace(marked, rf"<n>\s?(?i:{UNITS})(?![\p{{L}}\p{{N}}])", "<n> <u>")
    return F.array_remove(F.split(F.lower(marked), r"[^\p{L}\p{N}<>]+"), "")


def _without(words: Column, *marks: str) -> Column:
    """The words that are none of these placeholders."""
    return F.filter(words, lambda w: ~w.isin(*marks))


def _slots(text: Column) -> tuple[Column, Column]:
    """Values of the numbers and of the names of a text, in order."""
    return (
        F.regexp_extract_all(F.regexp_replace(text, _NAME, "<p>"), F.lit(_NUMBER), 0),
        F.regexp_extract_all(text, F.lit(_NAME), 0),
    )


def _windows(words: Column, length: Column) -> Column:
    """(at, window) of every window of so many words; a shorter text is one window."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))
    return F.transform(starts, lambda k: F.struct(k.alias("at"), F.xxhash64(F.slice(words, k + 1, length)).alias("window")))


def _value(words: Column, at: Column, numbers: Column, names: Column) -> Column:
    """The value behind the placeholder at a position; null for other words."""
    word, before = F.get(words, at), F.slice(words, 1, at)
    nth = lambda mark: F.size(F.filter(before, lambda w: w == mark))
    return F.when(word == "<n>", F.get(numbers, nth("<n>"))).when(word == "<p>", F.lower(F.get(names, nth("<p>"))))


def _best_shift(k: Column) -> Column:
    """Of a row's shifts, the one under which the item's word at a position and those around it fit best; null if its word fits none."""
    fits = lambda at, shift: F.coalesce(F.get("item_words", at) == F.get("words", at + shift), F.lit(False))
    around = lambda shift: sum((fits(k + d, shift).cast("int") for d in (-2, -1, 1, 2)), F.lit(0))
    usable = F.filter("near", lambda shift: fits(k, shift))
    return F.array_max(F.transform(usable, lambda shift: F.struct(around(shift).alias("around"), (-F.abs(shift - F.get("near", F.size("near") / 2))).alias("close"), shift.alias("shift"))))["shift"]


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row_key, doc_id, item_id, share) for each benchmark item that stands in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; ``row_key`` is a hash of the document's id
    and text, and ``share`` the part of the item's template words found in place. Null and empty texts match
    nothing, repeated rows give one result, an item shorter than a window needs all of its words, and one that is
    all numbers and names is found nowhere.
    """
    items = benchmark.where("text is not null").select("item_id", F.col("text").alias("_item"))
    # Documents in capitals or small letters show no names, so items are looked for without that mark too.
    forms = F.array_distinct(F.array(template_words(F.col("_item")), template_words(F.col("_item"), names=False)))
    items = items.select("*", F.posexplode(forms).alias("form", "item_words")).where("size(item_words) > 0")
    length = F.least(F.size("item_words"), F.lit(WINDOW))
    item_windows = items.select("item_id", "form", "item_words", length.alias("length"), F.inline(_windows(F.col("item_words"), length)).alias("item_at", "window"))
    item_windows = item_windows.where(F.size(_without(F.slice("item_words", F.col("item_at") + 1, F.col("length")), "<n>", "<u>", "<p>")) > 0)
    item_windows = stored(spark, item_windows.select("item_id", "form", "item_at", "window").distinct(), "item-windows")
    if item_windows.count() <= BROADCAST_ROWS:
        item_windows = F.broadcast(item_windows)
    keyed = docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    probes = keyed.select("row_key", template_words(F.col("text")).alias("words"))
    # Items shorter than a window are looked for with windows of their own length.
    short = [r.n for r in items.select(F.size("item_words").alias("n")).where(F.col("n") < WINDOW).distinct().collect()]
    windows = [_windows(F.col("words"), F.lit(n)) for n in (WINDOW, *short)]
    probes = probes.select("row_key", F.inline(F.concat(*windows)).alias("at", "window"))
    found = probes.join(item_windows, "window").select("row_key", "item_id", "form", (F.col("at") - F.col("item_at")).alias("shift"))
    # Shifts that are near each other share a stretch of 2 * NEAR, of which each shift is in two.
    stretch = F.floor(F.col("shift") / NEAR)
    near = found.withColumn("stretch", F.explode(F.array(stretch, stretch - 1))).groupBy("row_key", "item_id", "form", "stretch").agg(F.array_sort(F.collect_set("shift")).alias("near"))
    candidates = stored(spark, near.groupBy("row_key", "item_id", "form").agg(F.collect_set("near").alias("shifts")), "leak-candidates")
    if candidates.count() <= BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    else:  # so only texts that may hold an item are shuffled
        keyed = mark_possible(keyed, "row_key", candidates, "_possible").where("_possible").drop("_possible")

    numbers, names = _slots(F.col("text"))
    item_numbers, item_names = _slots(F.col("_item"))
    rows = keyed.join(candidates, "row_key").withColumns({"words": template_words(F.col("text")), "numbers": numbers, "names": names})
    rows = rows.join(items.withColumns({"item_numbers": item_numbers, "item_names": item_names}), ["item_id", "form"])
    rows = rows.drop("text", "_item").withColumn("near", F.explode("shifts")).drop("shifts")
    places = F.sequence(F.lit(0), F.size("item_words") - 1)
    in_place = F.filter(F.transform(places, lambda k: F.struct(k.alias("k"), _best_shift(k).alias("shift"))), lambda x: x["shift"].isNotNull())
    pairs = F.transform(
        F.filter("in_place", lambda x: F.get("item_words", x["k"]).isin("<n>", "<p>")),
        lambda x: F.struct(
            _value(F.col("item_words"), x["k"], F.col("item_numbers"), F.col("item_names")).alias("item"),
            _value(F.col("words"), x["k"] + x["shift"], F.col("numbers"), F.col("names")).alias("doc"),
        ),
    )
    rows = rows.withColumn("in_place", in_place)
    rows = rows.withColumn("share", F.size("in_place") / F.size("item_words"))
    no_numbers = lambda words: F.size(_without(words, "<n>", "<u>"))
    rows = rows.where(no_numbers(F.transform("in_place", lambda x: F.get("item_words", x["k"]))) >= MIN_SHARE * no_numbers(F.col("item_words")))
    rows = rows.where((F.col("share") >= MIN_SHARE) & ((F.size("item_words") >= WINDOW) | (F.col("share") == 1)))
    rows = rows.withColumn("pairs", F.array_distinct(pairs))
    rows = rows.where(F.size("pairs") == F.size(F.array_distinct("pairs.item")))
    return rows.groupBy("row_key", "doc_id", "item_id").agg(F.max("share").alias("share"))


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = stored(spark, find_leaks(spark, docs, benchmark).select(F.col("row_key").alias("_row_key")).distinct(), "leaks")
    if leaks.count() <= BROADCAST_ROWS:
        leaks = F.broadcast(leaks)
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(leaks, "_row_key", "left_anti").drop("_row_key")
