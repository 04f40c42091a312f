"""Conversation repair against a search that keeps whole strings.  All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from passoire.llm import conversations

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain(rows: list[tuple]) -> tuple:
    """The report of a conversation, by comparing all edits as strings."""
    seen, faults = set(), []
    for _, role, text in rows:
        content = text.strip(conversations.SPACES)
        faults.append("blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else "")
        seen.add((role, text))
    best = {"": (0, "", ())}

    def offer(table, end, cost, letters, lines):
        if end not in table or (cost, letters) < table[end][:2]:
            table[end] = cost, letters, lines

    def with_inserts(table):
        for _ in range(4):
            for end, (cost, letters, lines) in list(table.items()):
                offer(table, AFTER[end], cost + 2, letters + "I", (*lines, NAMES[AFTER[end]] + ":"))
        return table

    with_inserts(best)
    for (_, role, text), fault in zip(rows, faults):
        new: dict = {}
        for end, (cost, letters, lines) in best.items():
            offer(new, end, cost + 3, letters + "D", lines)
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                if role[:1] == AFTER[end] or role[:1] == "s" and not end:
                    offer(new, role[:1], more, letters + "K", (*lines, f"{role}:{text}"))
                offer(new, AFTER[end], more + 2, letters + "R", (*lines, f"{NAMES[AFTER[end]]}:{text}"))
        best = with_inserts(new)
    cost, letters, lines = min((best[end] for end in ("", "a") if end in best), key=lambda b: b[:2])
    numbers = [n for n, _, _ in rows if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversation(draw: random.Random, turns: int) -> list[tuple]:
    numbers = [None, *range(12)]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " ", ""]
    texts = ["a.", "b!", "c", "d?", " ", "", "e\t", f"f{draw.random()}."]
    rows = [(draw.choice(numbers), draw.choice(roles), draw.choice(texts)) for _ in range(turns)]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.mark.parametrize("held", [(conversations.HELD_NODES, conversations.HELD_CHARACTERS), (20, 5)])
def test_edits_are_the_cheapest(monkeypatch, held):
    monkeypatch.setattr(conversations, "HELD_NODES", held[0])
    monkeypatch.setattr(conversations, "HELD_CHARACTERS", held[1])
    draw = random.Random(6)
    for n in range(2000):
        rows = conversation(draw, 300 if n % 100 == 0 else draw.choice([1, 2, 3, 5, 8, 20]))
        repair = conversations.Repair(n)
        for row in rows:
            repair.read(*row)
        assert repair.finish()[1:] == plain(rows)


def test_colliding_hashes_are_noticed(monkeypatch):
    monkeypatch.setattr(conversations, "_MODULUS", 1)
    draw = random.Random(7)
    for n in range(300):
        rows = conversation(draw, 8)
        repair = conversations.Repair(n)
        for row in rows:
            repair.read(*row)
        assert repair.finish()[1:] == plain(rows)


def test_whole_table(spark):
    draw = random.Random(8)
    each = {i: conversation(draw, draw.randint(1, 9)) for i in [None, *range(60)]}
    rows = [(i, *row, "extra") for i, turns in each.items() for row in turns]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string")
    found = {r[0]: tuple(r)[1:] for r in conversations.conversation_audits(table).collect()}
    assert found == {i: plain(turns) for i, turns in each.items()}
    repaired: dict = {i: [] for i in each}
    for r in conversations.repaired_conversations(table).collect():
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    assert {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in repaired.items()} == {i: f[-1] for i, f in found.items()}
    nulls = spark.createDataFrame([(1, None, None, None)], "conv_id long, turn int, role string, text string")
    assert tuple(conversations.conversation_audits(nulls).first())[:8] == (1, 0, 1, 0, 0, 0, 3, "D")
    assert conversations.conversation_audits(nulls.limit(0)).count() == 0
