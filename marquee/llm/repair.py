"""Repair the order of turns in chat conversations with the fewest edits.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user and an assistant turn. Turns
that are blank, said before or cut off are faults. Edits keep, delete or insert a turn, or give it another role, at the
costs below, and iterative-deepening A* finds the cheapest list of edits: a depth-first search that tries edits in
alphabetical order and gives up where a path must cost more than the present bound. If no path ends within the bound, the
bound rises to the least cost that could. A table keeps what each failed state is known to cost at least, so no state is
searched twice under one bound. The first path that ends is the answer: the cheapest, and of those the first by alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE_COST, INSERT_COST, REROLE_COST = 2, 5, 1
TRUNCATED_COST = 5  # for a cut-off turn that stays

SPACE = r"[\x20\x09-\x0D]"
# States of the search are named for the role of the last turn; START is before the first. The next turn that edits can make:
START = ""
MADE = {START: "user", "s": "user", "u": "assistant", "a": "user"}
LEGAL = {"su", "ua", "au"}
STRETCH = 50


def _moves(turns: list[tuple[str, str | None]], at: int, last: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
    """Edits possible after ``at`` turns with ``last`` as the last role: (initial, cost, state after it), by alphabet."""
    made = MADE[last][0]
    if at < len(turns):
        yield "D", DELETE_COST, (at + 1, last)
    yield "I", INSERT_COST, (at, made)
    if at < len(turns):
        role, fault = turns[at]
        if fault not in (BLANK, DUPLICATE):
            stays = TRUNCATED_COST if fault else 0
            if last + role in LEGAL or (last == START and role in ("s", "u")):
                yield "K", stays, (at + 1, role)
            yield "R", stays + REROLE_COST, (at + 1, made)


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for ``turns`` (initial of the role, fault or None).

    Long conversations are searched in stretches, the last one first, so each search ends where the answer is already known.
    """
    goals = {(len(turns), START): (0, ""), (len(turns), "a"): (0, "")}
    rest = [0] * (len(turns) + 2)  # what the turns from each position on cost at least, whatever came before
    for begin in range((len(turns) - 1) // STRETCH * STRETCH, -1, -STRETCH):
        end = min(begin + STRETCH, len(turns))
        rest[end] = min(cost for cost, _ in goals.values())
        for i in range(end - 1, begin - 1, -1):
            # A fault costs 2 at least, and two sound neighbours whose roles may not follow each other cost 1.
            (role, fault), after = turns[i], turns[i + 1] if i + 1 < end else None
            rest[i] = rest[i + 1] + (DELETE_COST if fault else 0)
            if after and not fault and not after[1] and role + after[0] not in LEGAL:
                rest[i] = max(rest[i], rest[i + 2] + REROLE_COST)
        failed = {state: cost for state, (cost, _) in goals.items()}
        goals = {(begin, last): _search(turns, (begin, last), goals, failed, rest) for last in (MADE if begin else [START])}
    return goals[0, START]


def _search(turns: list, start: tuple[int, str], goals: dict, failed: dict[tuple[int, str], int], rest: list[int]) -> tuple[int, str]:
    """Cost and edits from ``start`` to the end, through one of ``goals``. ``failed`` holds what states cost at least."""
    least = lambda state: failed.get(state, rest[state[0]])
    while True:
        bound, path = least(start), []
        stack = [(start, 0, _moves(turns, *start))]
        while stack:
            state, spent, moves = stack[-1]
            if state in goals:
                cost, edits = goals[state]
                return spent + cost, "".join(path) + edits
            for edit, cost, after in moves:
                if spent + cost + least(after) <= bound:
                    path.append(edit)
                    stack.append((after, spent + cost, _moves(turns, *after)))
                    break
            else:
                failed[state] = min(cost + least(after) for _, cost, after in _moves(turns, *state))
                stack.pop()
                del path[-1:]


def _repair(turns: list[dict]) -> dict:
    seen, faults = set(), []
    for turn in turns:
        faults.append(turn["fault"] if turn["fault"] == BLANK or turn["key"] not in seen else DUPLICATE)
        seen.add(turn["key"])
    initials = [turn["initial"] for turn in turns]
    cost, audit = cheapest_edits(list(zip(initials, faults)))
    places, roles, at, last = [], [], 0, START
    for edit in audit:
        if edit != "D":
            places.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else MADE[last])
            last = initials[at] if edit == "K" else MADE[last][0]
        at += edit != "I"
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return {"faults": faults, "illegal": illegal, "cost": cost, "audit": audit, "places": places, "roles": roles}


REPAIR = "faults array<string>, illegal long, cost long, audit string, places array<int>, roles array<string>"


def _repairs(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_repair(list(t)) for t in turns], columns=["faults", "illegal", "cost", "audit", "places", "roles"])


def _fault(text: Column) -> Column:
    """``blank`` or ``truncated``: no sentence ends at the last character that isn't white space."""
    return F.when(~text.rlike(SPACE.replace("[", "[^", 1)), BLANK).when(~text.rlike(rf"[.!?]{SPACE}*\z"), TRUNCATED)


def repair_conversations(chats: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Repair every conversation of ``chats`` (conv_id, turn, role, text).

    Returns per conversation: ``conv_id``; ``gaps``, numbers missing between its first and last turn; ``faults``, the fault of
    each turn or null; ``illegal``, neighbours whose roles may not follow each other; ``cost``; ``audit``, the initials of
    the edits (Delete, Insert, Keep, Rerole); and ``repaired``, the turns (role, text) that they lead to.

    Turns are ordered by ``turn`` (nulls first), ties by role, then text. Null roles and texts count as empty, so such turns
    get a role or are deleted; repeated rows are duplicates. ``conv_ids`` (conv_id) may name conversations that have no
    turns left: they are returned without edits. Rows without a ``conv_id`` form one conversation. Other columns are
    ignored, and empty tables give an empty result. Texts stay in Spark: the search sees roles, faults and digests. A
    conversation is one example, so its turns come together in one row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = chats.select("conv_id", turn.alias("t"))
    if conv_ids is not None:  # collect_list leaves nulls out
        rows = rows.unionByName(conv_ids.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    searched = F.transform("turns", lambda t: F.struct(
        F.substring(t["role"], 1, 1).alias("initial"),
        _fault(t["text"]).alias("fault"),
        F.sha2(F.to_json(F.struct(t["role"], t["text"])), 256).alias("key"),
    ))
    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    kept = lambda place, role: F.struct(
        F.coalesce(role, F.get(F.col("turns.role"), place)).alias("role"), F.coalesce(F.get(F.col("turns.text"), place), F.lit("")).alias("text")
    )
    return grouped.withColumn("r", F.pandas_udf(_repairs, REPAIR)(searched)).select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        "r.faults", "r.illegal", "r.cost", "r.audit",
        F.zip_with("r.places", "r.roles", kept).alias("repaired"),
    )


def repair_digests(repairs: DataFrame) -> DataFrame:
    """Summarise ``repair_conversations``: counts of each fault and a SHA-256 digest of the repaired turns."""
    count = lambda fault: F.size(F.filter("faults", lambda f: f.eqNullSafe(F.lit(fault)))).cast("long").alias(fault)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repairs.select(
        "conv_id", "gaps", count(BLANK), count(DUPLICATE), count(TRUNCATED), "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
