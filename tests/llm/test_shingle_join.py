"""Similarity groups against a comparison of all pairs."""

import random
import re

import pytest

from gridhouse.llm import shingle_join
from gridhouse.llm.shingle_join import keep_one_of_each_group, similar_documents
from tests.llm.conftest import prose


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        return i if group[i] == i else root(group[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def corpus():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one two", "ONE two", "one two three", "É é É", "é é É"]
    for k, length in enumerate([8, 20, 45, 90, 160, 300, 700]):
        base = prose(k, length)
        texts += [" ".join(base)] * 2
        for _ in range(24):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + length // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(["x", "y y", ""])
            texts.append(" ".join(copy))
    texts += [" ".join(prose(100 + k, 60)) for k in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, documents, size, percent):
    rows = corpus()
    found = similar_documents(spark, documents(rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, percent)


def test_large_groups_are_compared_in_small_blocks(spark, documents, monkeypatch):
    tables = {}
    keep = lambda spark, df, name: tables.setdefault(name, shingle_join_stored(spark, df, name))
    shingle_join_stored = shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", keep)
    monkeypatch.setattr(shingle_join, "SMALL_GROUP", 2)
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 3)
    # Texts with one long passage in common, but too different to be linked, and a near copy of each.
    passage = prose(1, 60)
    rows = [(2 * k + j, " ".join(passage + prose(10 + k, 40) + ["end"] * j)) for k in range(12) for j in range(2)]
    found = similar_documents(spark, documents(rows), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 4, 85)
    groups = tables["open-groups"].groupBy("signature").agg({"set_key": "collect_set"}).collect()
    members = [frozenset(r[1]) for r in groups]
    assert len(members) == len(set(members)) > 0


def test_keeps_the_first_of_each_group(spark, documents):
    text = " ".join(prose(1, 50))
    rows = [(5, text), (3, text + " more"), (9, None), (10, ""), (None, "alone in the world"), (7, text)]
    kept = keep_one_of_each_group(spark, documents(rows))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["10", "3", "9", "None"]
    assert kept.columns == documents(rows).columns


def test_empty_table(spark, documents):
    assert similar_documents(spark, documents([])).count() == 0
