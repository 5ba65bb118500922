"""Repairs are the cheapest ones, and among these the least audit."""

import heapq
import random

from gridhouse.llm.turn_repair import cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def search(code: str) -> tuple[int, str, list, list]:
    """The same by trying all edits in order of cost and audit."""
    queue, done, n = [(0, "", 0, "", (), ())], set(), len(code) // 2
    while True:
        cost, audit, i, last, rows, roles = heapq.heappop(queue)
        if i > n:
            return cost, audit, list(rows), list(roles)
        if (i, last) in done:
            continue
        done.add((i, last))
        fits = lambda role: last + role in ("s", "u", "su", "ua", "au")
        new = [r for r in ("user", "assistant") if fits(r[0])]
        for role in new:
            heapq.heappush(queue, (cost + 5, audit + "I", i, role[0], (*rows, 0), (*roles, role)))
        if i == n:
            if last in ("", "a"):
                heapq.heappush(queue, (cost, audit, n + 1, last, rows, roles))
            continue
        own, fault = code[2 * i : 2 * i + 2]
        heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, rows, roles))
        if fault in "-t":
            extra = 5 * (fault == "t")
            if fits(own):
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, own, (*rows, i + 1), (*roles, "")))
            for role in new:
                heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, role[0], (*rows, i + 1), (*roles, role)))


def test_edits_equal_a_full_search():
    rng = random.Random(5)
    codes = ["", "s-", "x-"] + ["".join(rng.choice("suua ax") + rng.choice("---tbd") for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    for code, (cost, audit, _, rows, roles) in zip(codes, cheapest_edits(codes)):
        assert (cost, audit, rows, [r or "" for r in roles]) == search(code), code


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "user", "Yes! \n"),
        (2, None, None, None), (2, 4, "user", "cut off"), (2, 4, "assistant", "Done?"),
        (3, 0, "user", " \t\x0b"),
    ]  # made up for the test
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    one = got[1]
    assert (one["gaps"], one["duplicate"], one["illegal"], one["cost"], one["audit"]) == (1, 1, 2, 3, "KKDR")
    assert one["repaired"] == "system:Be kind.\nuser:Hi.\nassistant:Yes! \n"
    two = got[2]
    assert (two["gaps"], two["blank"], two["truncated"], two["illegal"]) == (0, 1, 1, 1)
    assert (two["cost"], two["audit"], two["repaired"]) == (6, "DDD", "")
    assert (got[3]["cost"], got[3]["repaired"]) == (2, "")


def test_a_very_long_conversation_and_none(spark):
    turns = spark.range(30_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text", "'x' plan", "1 r")
    row = repair_conversations(turns).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)
    assert repair_conversations(turns.limit(0)).count() == 0
