"""Main text of web pages: what a host doesn't repeat, with tags as evidence beside the repeats.

Repeats are found with a suffix array of each host that Spark sorts: every token outside the articles starts
a suffix, suffixes are grouped by host and first tokens, and a group from several pages is a long repeated
substring. Tokens that such substrings cover are boilerplate; the unique runs between them stay. Inside articles
writers quote and copy, so there only whole blocks that nearly all pages of the host have are boilerplate.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm.storage import stored
from gridhouse.llm.url_filter import url_parts
from gridhouse.llm.wordhash import mix, split_words

REPEATED_TOKENS = 6  # length of a substring that counts when repeated
REPEATED_PAGES = 3  # distinct pages of a host that must have it
ARTICLE_SHARE = 0.8  # of a host's pages that must have a block of their articles for it to be a notice

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_UNSEEN = frozenset("head title script style noscript template svg canvas iframe object audio video math select option datalist".split())
_BOILERPLATE = frozenset("nav menu header footer aside form button dialog textarea".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Parts of class names and ids that mark menus, notices, adverts, shares and reader comments.
_MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation topnav "
    "breadcrumb breadcrumbs header footer masthead copyright comment comments disqus respond replies share sharing social related "
    "recommended recommendations widget toolbar pagination pager skip".split()
)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_UNKNOWN, _DROPPED, _ARTICLE, _HIDDEN = range(4)


class _Blocks(HTMLParser):
    """Collects (zone, text) for each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.blocks: list[tuple[int, str]] = []
        self._text: list[str] = []
        self._zone = _UNKNOWN

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.blocks.append((self._zone, text))
            self._text = []

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        now = self.open[-1][1] if self.open else _UNKNOWN
        if now == _HIDDEN or tag in _UNSEEN:
            return _HIDDEN
        values = dict(attrs)
        if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style") or ""):
            return _HIDDEN
        marks = re.split(r"[^a-z]+", f"{values.get('class') or ''} {values.get('id') or ''}".lower()) if len(values) else ()
        marked = not _MARKS.isdisjoint(marks) or (values.get("role") or "").lower() in _ROLES
        if tag in ("html", "body"):
            return now
        if now == _ARTICLE and tag == "header" and not marked:
            return now  # the article's own heading
        if marked or tag in _BOILERPLATE or now == _DROPPED:
            return _DROPPED
        if tag in ("article", "main") or (values.get("role") or "").lower() in ("main", "article"):
            return _ARTICLE
        return now

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if any(t == "p" for t, _ in self.open):
                self._close("p")
        for old in _CLOSES.get(tag, ()):
            if self.open and self.open[-1][0] == old:
                self._close(old)
        if tag in ("br", "td", "th"):
            self._text.append(" ")
        if tag not in _VOID:
            self.open.append((tag, self._enter(tag, attrs)))
            if tag in _BLOCKS:
                self._zone = self.open[-1][1]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in _BLOCKS and self.open:
            self.open.pop()

    def _close(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        if any(t == tag for t, _ in self.open):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        zone = self.open[-1][1] if self.open else _UNKNOWN
        if zone == _HIDDEN:
            return
        if zone != self._zone:
            self._end_block()
            self._zone = zone
        self._text.append(data)


def page_blocks(html: str) -> list[tuple[int, str]]:
    """The page's text blocks in order, each with its zone."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def _suffixes(texts: pa.Array) -> list[np.ndarray]:
    """For each text, a hash of the first ``REPEATED_TOKENS`` tokens of every suffix that has so many."""
    result = []
    for words in split_words(texts):
        n, h = len(words.hashes), words.hashes
        sums = np.zeros(max(0, n - REPEATED_TOKENS + 1), np.uint64)
        for k in range(REPEATED_TOKENS if len(sums) else 0):
            sums = mix(sums + h[k : k + len(sums)])
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            result.append(sums[a : max(a, b - REPEATED_TOKENS + 1)].view(np.int64))
    return result


def _block_key(text: str) -> int | None:
    """A hash of a whole block; null if it is too short to count when repeated."""
    if len(text.split()) < REPEATED_TOKENS:
        return None
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _repeatable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What may repeat of each page: suffixes outside the article and blocks inside it; and if tags leave text undecided."""
    for batch in batches:
        pages = [page_blocks(html.as_py() or "") for html in batch["html"]]
        streams = pa.array([" ".join(t for zone, t in page if zone != _ARTICLE) for page in pages], pa.string())
        suffixes = [np.unique(s) for s in _suffixes(streams)]
        inside = [list({_block_key(t) for zone, t in page if zone == _ARTICLE} - {None}) for page in pages]
        undecided = [any(zone == _UNKNOWN for zone, _ in page) for page in pages]
        longs = pa.list_(pa.int64())
        yield pa.record_batch(
            [batch["row_key"], batch["host"], pa.array(suffixes, longs), pa.array(inside, longs), pa.array(undecided, pa.bool_())],
            names=["row_key", "host", "suffixes", "inside", "undecided"],
        )


def _unique_runs(blocks: dict[int, str], repeated: set[int]) -> dict[int, str]:
    """Blocks, by their place, without the tokens that repeated substrings cover."""
    tokens = [(k, word) for k, block in blocks.items() for word in block.split()]
    covered = np.zeros(len(tokens), bool)
    for at, suffix in enumerate(_suffixes(pa.array([" ".join(blocks.values())], pa.string()))[0].tolist()):
        if suffix in repeated:
            covered[at : at + REPEATED_TOKENS] = True
    lines: dict[int, list[str]] = {}
    for (k, word), gone in zip(tokens, covered, strict=True):
        if not gone:
            lines.setdefault(k, []).append(word)
    return {k: " ".join(words) for k, words in lines.items()}


def _n_words(blocks: dict[int, str]) -> int:
    return sum(len(block.split()) for block in blocks.values())


def main_text(html: str | None, repeated: set[int]) -> str:
    """Main blocks of a page, one to a line, given what its host repeats.

    Repeated blocks leave the article, unless they are most of it: then it is a copy of others and stays whole.
    Unmarked text outside counts if what is unique of it is longer than the article, which is then a teaser. A
    page without an article that is all repeats stays whole.
    """
    blocks = page_blocks(html or "")
    article, others = ({k: text for k, (zone, text) in enumerate(blocks) if zone == kind} for kind in (_ARTICLE, _UNKNOWN))
    own = {k: text for k, text in article.items() if _block_key(text) not in repeated} if repeated else article
    main = own if 2 * _n_words(own) > _n_words(article) else article
    if others:
        unique = _unique_runs(others, repeated) or ({} if article else others)
        if _n_words(unique) > _n_words(main):
            main = main | unique
    return "\n".join(main[k] for k in sorted(main))


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with the main text in ``text`` and its length in n_chars.

    Character references are decoded, white space inside a block is one space, and blocks are joined by line
    breaks. A null or empty page has an empty text, repeated rows count as one page, and columns named text or
    n_chars are replaced.
    """
    key = F.xxhash64("url", "html")
    seen = pages.select(key.alias("row_key"), url_parts(F.col("url"))[0].alias("host"), "html").where("html is not null")
    found = seen.mapInArrow(_repeatable, "row_key long, host string, suffixes array<long>, inside array<long>, undecided boolean")
    found = stored(spark, found.dropDuplicates(["row_key"]), "page-suffixes")
    times = F.count("*").alias("n")
    # Suffixes decide on unmarked text only, so hosts without any need none.
    unmarked = found.where("undecided").select("host").distinct()
    suffixes = found.join(unmarked, "host", "left_semi").select("host", F.explode("suffixes").alias("part")).groupBy("host", "part").agg(times)
    blocks = found.select("host", F.explode("inside").alias("part")).groupBy("host", "part").agg(times).where(F.col("n") >= REPEATED_PAGES)
    hosts = found.groupBy("host").agg(F.count("*").alias("n_pages"))
    notices = blocks.join(hosts, "host").where(F.col("n") >= ARTICLE_SHARE * F.col("n_pages"))
    repeated = suffixes.where(F.col("n") >= REPEATED_PAGES).select("host", "part").unionByName(notices.select("host", "part"))
    repeated = stored(spark, repeated.distinct(), "page-repeats")
    parts = F.when(F.col("undecided"), F.concat("suffixes", "inside")).otherwise(F.col("inside"))
    covered = found.select("row_key", "host", F.explode(parts).alias("part")).join(repeated, ["host", "part"])
    covered = stored(spark, covered.groupBy("row_key").agg(F.collect_set("part").alias("_repeated")), "covered-pages")

    @F.arrow_udf("string")
    def text(html: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), set(r.as_py() or ())) for h, r in zip(html, repeats, strict=True)], pa.string())

    texts = pages.withColumn("_row_key", key).join(covered.withColumnRenamed("row_key", "_row_key"), "_row_key", "left")
    return texts.withColumn("text", text("html", "_repeated")).withColumn("n_chars", F.length("text").cast("long")).drop("_row_key", "_repeated")
