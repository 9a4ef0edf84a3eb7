"""Conversation repair against a plain shortest-path search."""

from __future__ import annotations

import heapq
import random

from marquee.llm import repair

FAULTS = [None] * 5 + [repair.BLANK, repair.DUPLICATE, repair.TRUNCATED]


def plain_edits(turns):
    """Cheapest edits, first by alphabet, taken from a queue of all paths in order of cost and letters."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, path, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, path
        made = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, path + "I", at, made))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 2, path + "D", at + 1, last))
            if fault in (None, repair.TRUNCATED):
                stays = cost + (5 if fault else 0)
                heapq.heappush(queue, (stays + 1, path + "R", at + 1, made))
                if role == made or (role == "s" and last == ""):
                    heapq.heappush(queue, (stays, path + "K", at + 1, role))


def test_edits_are_the_cheapest_and_first_by_alphabet(monkeypatch):
    rng = random.Random(2)
    for stretch in (2, 5, 50):
        monkeypatch.setattr(repair, "STRETCH", stretch)
        for _ in range(2000):
            turns = [(rng.choice(["s", "u", "a", "u", "a", "", "x"]), rng.choice(FAULTS)) for _ in range(rng.randint(0, 12))]
            assert repair.cheapest_edits(turns) == plain_edits(turns)


def test_long_conversation():
    rng = random.Random(3)
    turns = [(rng.choice("sua"), rng.choice(FAULTS)) for _ in range(3000)]
    cost, audit = repair.cheapest_edits(turns)
    assert len(audit) - audit.count("I") == 3000
    assert cost == plain_edits(turns)[0]


def test_repaired_turns(spark):
    # Made-up turns; the conversations are damaged on purpose.
    chats = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),  # sound
        (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 6, "user", "Fine."), (2, 7, "user", "And"), (2, 8, "assistant", " \n"),
        (3, None, None, None), (3, 1, "assistant", "Yes! \n"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    df = spark.createDataFrame([(*row, "x") for row in chats], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (4,)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_conversations(df, ids).collect()}
    flat = {c: (r.gaps, r.faults, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]) for c, r in got.items()}
    assert flat == {
        1: (0, [None] * 3, 0, 0, "KKK", [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]),
        2: (2, [None, "duplicate", None, "truncated", "blank"], 3, 7, "KDRDD", [("user", "Hi."), ("assistant", "Fine.")]),
        3: (0, ["blank", None], 1, 4, "DD", []),
        4: (0, [], 0, 0, "", []),
        None: (0, [None] * 2, 0, 0, "KK", [("user", "Who?"), ("assistant", "Me.")]),
    }
    assert repair.repair_conversations(df.limit(0)).collect() == []
