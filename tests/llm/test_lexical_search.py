"""Search results equal a full scoring of every document."""

import math
import re
from collections import Counter

import pytest

from gridhouse.llm import lexical_search
from gridhouse.llm.lexical_search import search_documents
from tests.llm.conftest import prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def score_all(docs, items, top):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_items", [200, 3])
def test_results_equal_full_scoring(spark, documents, monkeypatch, block_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    words = prose(3, 12_000, words=300)
    docs = [(i, " ".join(words[i * 37 : i * 37 + 1 + i * i % 90])) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "Ærø ÆRØ x2-y's " * 3), (2004, " ".join(words)), (2004, "ærø")]
    items = [(i, " ".join(words[i * 500 : i * 500 + 25])) for i in range(10)] + [(90, "Ærø, Ærø X2"), (91, None), (92, "unseenword"), (93, docs[7][1])]
    got = search_documents(spark, documents(docs).repartition(3), spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, got.collect())) == score_all(docs, items, 20)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(spark, documents([]), items).count() == 0
    assert search_documents(spark, documents([(1, "a b")]), items.limit(0)).count() == 0
