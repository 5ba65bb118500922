"""Repair of damaged conversations by the cheapest edits that restore the order of turns.

A repaired conversation is empty, or has pairs of a user and an assistant turn after at most one system turn.
The cost of finishing from each (row, last role) is found from the end. Arcs that lie on a cheapest way become
nodes of a graph and are ranked by the first 1, 2, 4, ... letters of the audit that follows them. The ranks pick
the least audit, which is then read through the pointers that were doubled along the way, for many conversations at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Last role of what is repaired so far: none, system, user, assistant; and what a new user or assistant turn leads to.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {"s": (_SYSTEM, None, None, None), "u": (_USER, _USER, None, _USER), "a": (None, None, _ASSISTANT, None)}
_LETTERS = ".DIKR"  # stop, delete, insert, keep, relabel: in ASCII order
_PLAN = "cost long, audit string, illegal long, rows array<int>, roles array<string>"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): its faults, the cheapest repair and its result.

    A row's first fault counts: blank, duplicate (role and text seen earlier) or truncated (no full stop, exclamation
    or question mark at its end). ``audit`` lists the edits by initial, ``repaired`` the texts as ``role:text`` lines.
    Rows go by turn, nulls first, then by role and text; null roles and texts count as one space. One conversation
    must fit a row, since its result does.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(end == "", "b").when(F.col("repeated"), "d").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1).withColumn("fault", fault)
    row = F.struct(F.col("turn").isNotNull().alias("known"), "turn", "role", "text", "repeated", "fault")
    grouped = marked.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(row)).alias("r"),
        *[F.count_if(F.col("fault") == code).alias(name) for name, code in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))],
        (F.max("turn") - F.min("turn") + 1).alias("span"),
    )
    codes = F.array_join(F.transform("r", lambda x: F.concat(F.rpad(F.left(x["role"], F.lit(1)), 1, " "), x["fault"])), "")
    planned = grouped.withColumn("plan", F.pandas_udf(_plans, _PLAN)(codes))
    message = lambda i, role: F.when(i == 0, F.concat(role, F.lit(":"))).otherwise(
        F.concat(F.coalesce(role, F.get("r", i - 1)["role"]), F.lit(":"), F.get("r", i - 1)["text"])
    )
    turns_held = F.size(F.array_distinct(F.filter(F.transform("r", lambda x: x["turn"]), lambda t: t.isNotNull())))
    return planned.select(
        "conv_id",
        F.coalesce(F.col("span") - turns_held, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", "plan.illegal", "plan.cost", "plan.audit",
        F.array_join(F.zip_with("plan.rows", "plan.roles", message), "\n").alias("repaired"),
    )


def _plans(codes: pd.Series) -> pd.DataFrame:
    """Repairs of conversations given as role initial and fault of each row."""
    plans: list = [None] * len(codes)
    classes: dict[int, list[int]] = {}
    for i, code in enumerate(codes):
        classes.setdefault(len(code).bit_length(), []).append(i)
    for members in classes.values():  # of like length, so that short ones don't pay for the longest
        for i, plan in zip(members, cheapest_edits([codes.iloc[i] for i in members])):
            plans[i] = plan
    return pd.DataFrame(plans, columns=["cost", "audit", "illegal", "rows", "roles"])


def _arcs(code: str, base: int, arcs: list[tuple[int, int, int]]) -> int:
    """Append the arcs (from, letter, to) that lie on a cheapest way from any node on; returns the whole cost."""
    n = len(code) // 2
    after: list = []
    for i in range(n, -1, -1):
        steps: list[list[tuple[float, int, int]]] = [[], [], [], []]
        for state in range(4):
            here = steps[state]
            if i == n:
                here.append((0 if state in (_NONE, _ASSISTANT) else float("inf"), 0, 4 * n + state))
                continue
            role, fault = code[2 * i], code[2 * i + 1]
            here.append((DELETE + after[state], 1, 4 * (i + 1) + state))
            if fault in "-t":
                extra = TRUNCATED if fault == "t" else 0
                kept = _KEPT[role][state] if role in _KEPT else None
                if kept is not None:
                    here.append((extra + after[kept], 3, 4 * (i + 1) + kept))
                here.append((RELABEL + extra + after[_NEXT[state]], 4, 4 * (i + 1) + _NEXT[state]))
        without = [min(s)[0] for s in steps]
        costs = list(without)
        for state in (_USER, _ASSISTANT, _NONE, _SYSTEM):  # two insertions in a row end where they began
            onward = without if state >= _USER else costs
            inserted = INSERT + onward[_NEXT[state]]
            steps[state].append((inserted, 2, 4 * i + _NEXT[state]))
            costs[state] = min(without[state], inserted)
        for state in range(4):
            arcs.extend((base + 4 * i + state, letter, base + to) for cost, letter, to in steps[state] if cost == costs[state])
        after = costs
    return after[_NONE]


def cheapest_edits(codes: list[str]) -> list[tuple]:
    """(cost, audit, illegal neighbours, source rows, new roles) of each conversation; source row 0 is an insertion."""
    arcs: list[tuple[int, int, int]] = []
    sizes = [4 * (len(code) // 2 + 1) for code in codes]
    bases = np.cumsum([0, *sizes[:-1]]).tolist()
    costs = [_arcs(code, base, arcs) for code, base in zip(codes, bases)]
    source, letter, target = np.array(arcs, np.int64).T
    nodes = int(source.max()) + 1

    def least(rank: np.ndarray) -> np.ndarray:
        """The arc of least rank that leaves each node."""
        order = np.lexsort((rank, source))
        return order[np.searchsorted(source[order], np.arange(nodes))]

    # No two arcs of a node share a letter, so the first letter already fixes what follows an arc.
    pointer, rank, pointers = least(letter)[target], letter, []
    longest = 2 * max(map(len, codes)) + 4
    while 1 << len(pointers) < longest:
        pointers.append(pointer)
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    path = least(rank)[np.array(bases)][None, :]
    for pointer in pointers:
        path = np.concatenate([path, pointer[path]])

    plans = []
    for k, code in enumerate(codes):
        steps = path[:, k][letter[path[:, k]] > 0]
        letters = letter[steps]
        messages = steps[letters > 1]
        rows = np.where(letter[messages] == 2, 0, (source[messages] - bases[k]) // 4 + 1)
        roles = [None if kind == 3 else _ROLES[state] for kind, state in zip(letter[messages], (target[messages] - bases[k]) % 4)]
        initials = code[::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        plans.append((int(costs[k]), "".join(_LETTERS[x] for x in letters), illegal, rows.tolist(), roles))
    return plans
