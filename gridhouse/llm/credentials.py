"""Secrets in texts, and weak parts of credentials that only count together.

Assignments, access keys and long hexadecimal strings are reported by themselves. Other random-looking
strings, user names and endpoints say little alone: they are reported where a string stands in one scope
with an identifier or endpoint, which an interval join over the sorted candidates finds.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE = 200  # most characters between the parts of one credential; a blank line also ends a scope
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Weak parts: mixed strings of 20 characters or more, names given to a login, and addresses of services.
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
_IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|client_?id|account|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]{4,}|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,}""", re.IGNORECASE | re.ASCII)
#: Texts without any of this hold nothing to report.
_WORTH_A_LOOK = r"AKIA|[0-9a-f]{24}|(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_-]{20}"

Span = tuple[int, int, int]  # start, kind, end


def base_spans(text: str) -> list[Span]:
    """Spans that count by themselves."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in _LONG_HEX.finditer(text)])


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak spans that complete each other or a base span within one scope."""
    covered = sorted((a, b) for a, _, b in base)

    def free(start: int, end: int) -> bool:
        k = bisect_left(covered, (end,))
        return not k or covered[k - 1][1] <= start

    secrets = [(m.start(), 3, m.end()) for m in _SECRET.finditer(text) if free(*m.span())]
    secret_like = sorted(secrets + [s for s in base if s[1] != 1])
    if not secret_like:
        return []
    others = [(m.start(), kind, m.end()) for kind, p in ((4, _IDENTIFIER), (5, _ENDPOINT)) for m in p.finditer(text) if free(*m.span())]
    partners = sorted(others + [s for s in base if s[1] == 1])
    breaks = [m.start() for m in re.finditer(r"\n\s*\n", text)]
    in_scope = lambda a, b: b - a <= SCOPE and bisect_left(breaks, a) == bisect_left(breaks, b)
    linked = set()
    # A span is linked if the nearest counterpart before or after it is in scope, so one look to each side is enough.
    for spans, counterparts, find in ((secret_like, partners, bisect_left), (partners, secret_like, bisect_right)):
        starts = [start for start, _, _ in counterparts]
        reach = list(accumulate((end for _, _, end in counterparts), max))
        for start, kind, end in spans:
            at = find(starts, start)
            before = at > 0 and in_scope(min(reach[at - 1], start), start)
            if before or (at < len(starts) and in_scope(min(end, starts[at]), starts[at])):
                linked.add((start, kind, end))
    return sorted(linked - set(base))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_credentials(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_linked for every row of (doc_id, text).

    ``spans`` lists kind:start:end in code points, by start and kind; ``base_sha256`` is the hash of the same
    list without weak parts. A null or empty text has no spans; repeated rows are judged alike.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0)
        for batch in batches:
            rows = [nothing] * len(batch)
            worth = pc.match_substring_regex(batch["text"], _WORTH_A_LOOK).fill_null(False)
            for k in pc.indices_nonzero(worth).to_pylist():
                text = batch["text"][k].as_py()
                base = base_spans(text)
                more = linked_spans(text, base)
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                rows[k] = (kinds.count(0), kinds.count(1), kinds.count(2), digest, _written(sorted(base + more)), len(more))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch["doc_id"], *arrays], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_linked"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long")
