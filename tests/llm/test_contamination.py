"""Benchmark items are found verbatim and with other values, but not where values contradict each other."""

from gridhouse.llm import contamination
from gridhouse.llm.contamination import drop_leaks, find_leaks
from tests.llm.conftest import prose

QUESTION = "A train leaves at 9 o'clock and drives 120 km to see Anna Miller, who has 9 apples and gives half of them away. How many are left?"


def test_finds_verbatim_and_changed_items(spark, documents):
    passage = " ".join(prose(1, 18))
    benchmark = spark.createDataFrame([(1, QUESTION), (2, passage), (3, None), (4, ""), (5, "tiny item")], "item_id long, text string")
    filler = [" ".join(prose(10 + k, 70)) for k in range(20)]
    other = QUESTION.replace("9", "14").replace("120", "95").replace("Anna Miller", "Bob")
    wrong = QUESTION.replace("at 9", "at 14").replace("120", "95")
    rows = [
        (1, f"{filler[0]} {QUESTION} {filler[1]}"), (2, f"{filler[2]}.\n{other}\n{filler[3]}"), (3, f"{filler[4]} {wrong}"),
        (4, f"{filler[5]}\n{passage.upper()}"), (5, passage), (6, filler[6]), (7, None), (8, ""), (9, "tiny"), (10, "tiny item"), (5, passage),
    ]
    docs = documents(rows)
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark, docs, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (4, 2), (5, 2), (10, 5)}
    kept = drop_leaks(spark, docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 7, 8, 9] and kept.columns == docs.columns


def test_finds_items_with_shifted_parts(spark, documents):
    words = prose(30, 20)
    story = "Tom buys 3 red pens. Tom sells 2 old books. Tom finds 7 new coins."
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, story)], "item_id long, text string")
    split = " ".join([*words[:10], "inserted", *words[10:]])
    other = story.replace("Tom", "Mary Ann").replace("3", "5")
    rows = [(1, f"{' '.join(prose(31, 30))} {split} {' '.join(prose(32, 30))}"), (2, f"so it goes. {other}"), (3, story.upper()), (4, " ".join(words[:10]))]
    found = {(r.doc_id, r.item_id): r.share for r in find_leaks(spark, documents(rows), benchmark).collect()}
    assert found == {(1, 1): 1, (2, 2): 1, (3, 2): 1}


def test_finds_short_items_at_every_place(spark, documents):
    texts = [" ".join(prose(20 + n, n)) for n in (2, 4, 5, 6, 7)]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = [(10 * i + k, " ".join([*prose(50, 20 + k), text, *prose(60, 20)])) for i, text in enumerate(texts) for k in range(4)]
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark, documents(rows), benchmark).collect()}
    assert found >= {(10 * i + k, i) for i in range(5) for k in range(4)}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_leaks(spark, documents([(1, "a b c d e f")]), none).count() == 1
    assert find_leaks(spark, documents([]), none).count() == 0


def test_numbers_alone_are_no_leak(spark, documents):
    benchmark = spark.createDataFrame([(1, "Add 1 2 3 4 5 6 7 and 8"), (2, "1 2 3 4 5 6"), (3, "Anna Miller")], "item_id long, text string")
    counting = " ".join(map(str, range(10_000)))
    rows = [(1, counting), (2, "4 5 6 7 8 9 and 10"), (3, f"{counting} Add 9 8 7 6 5 4 3 and 2"), (4, "Add 5 and " * 3000), (5, "Bob")]
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark, documents(rows), benchmark).collect()}
    assert found == {(3, 1)}


def test_finds_items_beside_long_lists(spark, documents, monkeypatch):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    # Lists made up for the test.
    rows = [(1, f"{'Abel ' * 20_000}. {QUESTION}"), (2, f"{'12,' * 20_000}5 {QUESTION}"), (3, "Abel " * 20_000)]
    for most in (contamination.BROADCAST_ROWS, 0):
        monkeypatch.setattr(contamination, "BROADCAST_ROWS", most)
        assert {(r.doc_id, r.item_id) for r in find_leaks(spark, documents(rows), benchmark).collect()} == {(1, 1), (2, 1)}
