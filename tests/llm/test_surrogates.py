"""Surrogates keep form, distinctness and coreference. All personal data here is made up for the test."""

import re

from gridhouse.llm.surrogates import replace_personal_data

TEXT = "Write to jane.roe7@mail3.example.com or +1 (555) 010-2345, card 4000123412341234, from 10.20.30.40. Maria Sorel met Dr. Sorel; Мария Петрова too."


def test_replaces_and_keeps_form(spark, documents):
    rows = [(1, TEXT), (2, "Again jane.roe7@mail3.example.com and Maria."), (3, "Nothing here. Version 2.0, page 12 of 300."), (4, None), (5, ""), (6, "x@y.example a@y.example"), (6, "x@y.example a@y.example")]
    result = replace_personal_data(spark, documents(rows), "k")
    found = {r.doc_id: r for r in result.collect()}
    assert result.count() == 7
    text = found[1].text
    for secret in ("jane", "roe7", "555", "4000123412341234", "10.20.30.40", "Maria", "Sorel", "Мария", "Петрова"):
        assert secret not in text, secret
    form = r"Write to [a-z]{4}\.[a-z]{3}\d@[a-z]{4}\d\.[a-z]{7}\.com or \+1 \(\d{3}\) \d{3}-\d{4}, card 4\d{15}, from \d+\.\d+\.\d+\.\d+\. (\w+) (\w+) met Dr\. (\w+); ([А-я]+) ([А-я]+) too\."
    parts = re.fullmatch(form, text)
    assert parts and parts[2] == parts[3] and parts[1].endswith("na") and parts[4].endswith("на")
    mail = re.search(r"\S+@\S+", text)[0]
    assert found[2].text == f"Again {mail} and {parts[1]}."
    assert [found[k].text for k in (3, 4, 5)] == [rows[2][1], None, ""] and found[3].n_entities == 0
    one, other = found[6].text.split()
    assert one != other and one.split("@")[1] == other.split("@")[1]


def test_key_and_collisions(spark, documents):
    rows = [(k, f"10.0.{k // 250}.{k % 250} and Mr Name{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyzabcd'[k // 100]}") for k in range(1000)]
    docs = documents(rows)
    texts = [r.text for r in replace_personal_data(spark, docs, "one").collect()]
    assert len({t.split(" ")[0] for t in texts}) == 1000 and len({t.split(" ")[-1] for t in texts}) == 1000
    assert set(texts) != {r.text for r in replace_personal_data(spark, docs, "two").collect()}
    assert replace_personal_data(spark, documents([]), "one").count() == 0


def test_every_short_address_is_taken(spark, documents):
    addresses = [f"{a}@{b}.co" for a in range(10) for b in range(10)]
    result = [r.text for r in replace_personal_data(spark, documents(enumerate(addresses)), "k").collect()]
    assert len(set(result)) == 100 and not set(result) & set(addresses)
    assert all(re.fullmatch(r"\d[a-p]*@\d\.co", t) for t in result)
