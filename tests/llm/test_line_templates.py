"""Recurring lines with variable fields are dropped; prose and copied documents stay."""

from pyspark.sql import functions as F

from gridhouse.llm import line_templates
from gridhouse.llm.line_templates import drop_recurring_lines
from tests.llm.conftest import prose


def test_templates_recur_with_other_fields(spark, documents):
    passage = " ".join(prose(1, 60))
    rows = []
    for k in range(30):
        own = [" ".join(prose(1000 + 10 * k + j, 25)) for j in range(3)]
        footer = f"Page {k} of {k * 7} was printed on 2026-03-{k:02d} by the archive"
        name = f"This long notice was written for our dear reader {prose(500 + k, 1, 5000)[0]} and nobody else at all"
        rows.append((k, "\n".join([own[0], footer, own[1], name, own[2]] + [passage] * (k < 4))))
    copy = "\n".join(" ".join(prose(90 + j, 25)) for j in range(4))
    rows += [(100 + k, copy) for k in range(20)] + [(200, None), (201, ""), (202, "\n\n")]
    result = {r.doc_id: r for r in drop_recurring_lines(spark, documents(rows)).collect()}
    texts = dict(rows)
    dropped = [set(texts[k].split("\n")) - set(result[k].text.split("\n")) for k in range(30)]
    for start in ("Page ", "This long notice", passage[:20]):
        keepers = [k for k in range(30) if any(x.startswith(start) for x in texts[k].split("\n")) and not any(x.startswith(start) for x in dropped[k])]
        assert len(keepers) == 1, start
    assert all(len(result[k].text.split("\n")) >= 3 for k in range(30))
    assert all(result[i].text == texts[i] and result[i].n_dropped == 0 for i in texts if i >= 100)


def test_short_lines_recur(spark, documents):
    names, groups = prose(3, 12, 5000), prose(4, 9, 5000)
    rows = []
    for k in range(60):
        own = [" ".join(prose(2000 + 10 * k + j, 25)) for j in range(3)]
        posted = f"Posted by {names[k % 12]} in {groups[k // 12 + k % 4]}"
        rows.append((k, "\n".join([own[0], "Read more", own[1], posted, f"{names[k % 12]} wrote this {k}", str(k), own[2]])))
    rows += [(100 + k, f"{' '.join(prose(5000 + k, 25))}\nSeldom seen\n{' '.join(prose(6000 + k, 5))}") for k in range(20)]
    result = {r.doc_id: r for r in drop_recurring_lines(spark, documents(rows)).collect()}
    kept = [line for k in range(60) for line in result[k].text.split("\n")]
    assert [sum(start in line for line in kept) for start in ("Read more", "Posted by", "wrote this")] == [1, 1, 1]
    assert all(str(k) in result[k].text.split("\n") for k in range(60))
    assert all(result[100 + k].n_dropped == 0 for k in range(20))


def test_only_copies_count_once(spark, documents):
    block = [" ".join(prose(7000 + j, 12)) for j in range(10)]
    rows = [(k, "\n".join([*block, " ".join(prose(8000 + k, 15))])) for k in range(50)]
    rows += [(100 + k, f"Printed for reader {k} today") for k in range(40)] + [(200 + k, "The same few words") for k in range(40)]
    result = {r.doc_id: r for r in drop_recurring_lines(spark, documents(rows)).collect()}
    assert sorted(result[k].n_dropped for k in range(50)) == [0] + [10] * 49
    assert sorted(result[100 + k].n_dropped for k in range(40)) == [0] + [1] * 39
    assert all(result[200 + k].n_dropped == 0 for k in range(40))


def test_few_texts_meet_their_list_of_lines(spark, documents, monkeypatch):
    rows = []
    for k in range(300):
        own = [" ".join(prose(20_000 + 10 * k + j, 15)) for j in range(4)]
        rows.append((k, "\n".join([own[0], "", f"Page {k} was printed by the archive", own[1], own[2], "", own[3]])))
    tables, stored = {}, line_templates.stored
    monkeypatch.setattr(line_templates, "stored", lambda spark, df, name: tables.setdefault(name, stored(spark, df, name)))
    for groups in (line_templates.MAX_GROUPS, 1):  # with one group, many other lines have the code of a dropped one
        tables.clear()
        monkeypatch.setattr(line_templates, "MAX_GROUPS", groups)
        result = {r.doc_id: r for r in drop_recurring_lines(spark, documents(rows)).collect()}
        kept = [k for k in result if result[k].n_dropped == 0]
        assert len(kept) == 1
        for k, text in rows:
            lines = [x for x in text.split("\n") if k in kept or not x.startswith("Page ")]
            assert result[k].text == "\n".join(lines)
        if groups > 1:
            assert tables["wrong-codes"].count() < 15


def test_clashing_columns_and_empty_table(spark, documents):
    docs = documents([(1, "a b c"), (1, "a b c")]).withColumn("n_lines", F.lit("x"))
    assert [r.n_lines for r in drop_recurring_lines(spark, docs).collect()] == [1, 1]
    assert drop_recurring_lines(spark, documents([])).count() == 0
