"""Repair of conversations whose turns were lost, emptied, cut off, repeated or given to the wrong speaker.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn.  The cheapest edits that make it so are found row by row.  For
each role that may come next, the cheapest edits so far are kept, as the last node
of a linked trail; trails share the nodes of their common beginning.  Of equally
cheap trails the one first in ASCII order wins.  Their first difference is found
through rolling hashes and ancestors at distances of powers of two.

What all trails agree on is settled: it is written out and forgotten, so a very long
conversation does not have to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
#: What the trail of edits so far ends with: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that may follow; a system turn may only come first.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Nodes or characters held before agreed edits are written out.
HELD_NODES, HELD_CHARACTERS = 4096, 1 << 22
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Trails:
    """Strings of edit letters that share their beginnings; node 0 is the empty string.

    ``up[node][k]`` is the ancestor 2**k letters before the node.
    """

    def __init__(self) -> None:
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [[]]

    def add(self, node: int, letter: str) -> int:
        up = [node]
        while len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * _BASE + ord(letter)) % _MODULUS)
        self.up.append(up)
        return len(self.up) - 1

    def at_depth(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def fork(self, a: int, b: int, same) -> tuple[int, int]:
        """The first nodes, of equal depth, at which two trails are not the ``same``; equal nodes if there are none."""
        depth = min(self.depth[a], self.depth[b])
        a, b = self.at_depth(a, depth), self.at_depth(b, depth)
        if same(a, b):
            return a, a
        for k in reversed(range(len(self.up[a]))):
            if k < len(self.up[a]) and not same(self.up[a][k], self.up[b][k]):
                a, b = self.up[a][k], self.up[b][k]
        return a, b

    def before(self, a: int, b: int) -> bool:
        """True if the string of ``a`` comes before that of ``b`` in ASCII order."""
        c, d = self.fork(a, b, lambda x, y: self.hash[x] == self.hash[y])
        if c != d and self.letter[c] != self.letter[d] and self.text(self.up[c][0], self.up[d][0]) == self.text(self.up[d][0], self.up[c][0]):
            return self.letter[c] < self.letter[d]
        return self.text(a) < self.text(b)  # one begins with the other, or two hashes collided

    def text(self, node: int, other: int = 0) -> str:
        """The letters of a node after the last one it shares with the ``other``."""
        start = 0 if not other else node if node == other else self.up[self.fork(node, other, int.__eq__)[0]][0]
        out = []
        while node != start:
            out.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(out))


class Repair:
    """The cheapest edits of one conversation, whose turns are read in order."""

    def __init__(self, conversation) -> None:
        self.conversation = conversation
        self.trails = Trails()
        self.best = {NOTHING: (0, 0)}  # cost and node for each end of the trail
        self.waiting: list[tuple] = []  # turns read but not settled
        self.characters, self.turns, self.audit = 0, [], []
        self.written, self.digest = NOTHING, hashlib.sha256()
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.last_initial = self.first_number = self.last_number = None
        self._insert()

    def read(self, number: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        if number is not None and number != self.last_number:
            self.first_number = number if self.first_number is None else self.first_number
            self.last_number, self.numbers = number, self.numbers + 1
        if self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = role[:1]
        content = text.rstrip(SPACES)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        lost = not content or key in self.seen
        cut_off = not lost and not content.endswith(SENTENCE_ENDS)
        self.blank += not content
        self.duplicate += bool(content) and lost
        self.truncated += cut_off
        self.seen.add(key)
        self.waiting.append((number, role, text))
        self.characters += len(text)
        before, self.best = self.best, {}
        for end, (cost, node) in before.items():
            self._offer(end, cost + DELETE, node, "D")
            if not lost:
                own = INITIALS.get(role[:1])
                if own == NEXT[end] or own == SYSTEM and end == NOTHING:
                    self._offer(own, cost + cut_off * CUT_OFF, node, "K")
                self._offer(NEXT[end], cost + REROLE + cut_off * CUT_OFF, node, "R")
        self._insert()
        self._drop_hopeless()
        if len(self.trails.up) > HELD_NODES or self.characters > HELD_CHARACTERS:
            self._settle()

    def _offer(self, end: int, cost: int, node: int, letter: str) -> None:
        known = self.best.get(end)
        if known is None or cost <= known[0]:
            new = self.trails.add(node, letter)
            if known is None or cost < known[0] or self.trails.before(new, known[1]):
                self.best[end] = cost, new

    def _insert(self) -> None:
        """Insert up to two turns; a third would only lead back to where two began."""
        for target in (USER, ASSISTANT, USER):
            for end in [e for e in self.best if NEXT[e] == target]:
                cost, node = self.best[end]
                self._offer(target, cost + INSERT, node, "I")

    def _drop_hopeless(self) -> None:
        """Forget ends from which nothing can be cheaper than from an assistant's turn."""
        if ASSISTANT in self.best:
            cost = self.best[ASSISTANT][0]
            for end, head_start in ((NOTHING, DELETE), (SYSTEM, 0)):
                if end in self.best and cost + head_start < self.best[end][0]:
                    del self.best[end]

    def _settle(self) -> None:
        """Write the edits that all trails share, and keep the rest as new trails."""
        trails, shared = self.trails, None
        for _, node in self.best.values():
            if shared is None:
                shared = node
            elif shared != node:
                a, b = trails.fork(shared, node, int.__eq__)
                shared = a if a == b else trails.up[a][0]
        self._write(trails.text(shared))
        needed = set()
        for _, node in self.best.values():
            while node != shared:
                needed.add(node)
                node = trails.up[node][0]
        self.trails, moved = Trails(), {shared: 0}
        for node in sorted(needed):
            moved[node] = self.trails.add(moved[trails.up[node][0]], trails.letter[node])
        self.best = {end: (cost, moved[node]) for end, (cost, node) in self.best.items()}

    def _write(self, letters: str) -> None:
        taken = 0
        for letter in letters:
            number, role, text = (None, "", "") if letter == "I" else self.waiting[taken]
            taken += letter != "I"
            if letter == "D":
                continue
            end = INITIALS[role[0]] if letter == "K" else NEXT[self.written]
            role = role if letter == "K" else ROLES[end]
            line = f"{role}:{text}" if self.written == NOTHING else f"\n{role}:{text}"
            self.digest.update(line.encode("utf-8", "surrogatepass"))
            self.written = end
            self.turns.append((self.conversation, number, role, text, letter))
        self.audit.append(letters)
        self.characters -= sum(len(text) for _, _, text in self.waiting[:taken])
        del self.waiting[:taken]

    def finish(self) -> tuple:
        """The conversation's report; all its turns are settled."""
        ends = [self.best[e] for e in (NOTHING, ASSISTANT) if e in self.best]
        cost, node = ends[0]
        for other, last in ends[1:]:
            if other < cost or other == cost and self.trails.before(last, node):
                cost, node = other, last
        self._write(self.trails.text(node))
        gaps = self.last_number - self.first_number + 1 - self.numbers if self.numbers else 0
        faults = self.blank, self.duplicate, self.truncated, self.illegal
        return self.conversation, gaps, *faults, cost, "".join(self.audit), self.digest.hexdigest()


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[tuple]]]:
    """Repaired turns and reports, in portions; a conversation's rows come one after another."""
    repair, turns, reports = None, [], []
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            for conversation, *turn in zip(*(c.to_pylist() for c in batch.slice(start, 512).columns)):
                if repair is None or conversation != repair.conversation:
                    if repair is not None:
                        reports.append(repair.finish())
                        turns += repair.turns
                    repair = Repair(conversation)
                repair.read(*turn)
            turns += repair.turns
            repair.turns = []
            yield turns, reports
            turns, reports = [], []
    if repair is not None:
        reports.append(repair.finish())
        yield turns + repair.turns, reports


def _in_order(rows: DataFrame, id_col: str) -> DataFrame:
    ordered = rows.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return ordered.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")


def _run(rows: DataFrame, part: int, schema: str) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _repairs(batches):
            if found[part]:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found[part])], names)

    return rows.mapInArrow(run, schema)


def conversation_audits(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its faults and the cheapest edits that repair it.

    ``rows`` has id, turn, role and text.  gaps counts the turn numbers missing
    between the first and last; blank, duplicate and truncated count the turns by
    their first fault; illegal counts neighbours that may not follow each other.
    ``audit`` has a letter per edit: K keeps a turn, R gives it to the user or the
    assistant, D deletes it, I inserts an empty one.  Blank turns and duplicates are
    always deleted.  ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    Turns without a number come first; turns with equal numbers are in order of role
    and text.  NULL roles and texts are empty, and rows without an id are one
    conversation.  One task reads a conversation, in order; it holds 16 bytes for
    every different turn, and texts only until their edits are settled.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _run(_in_order(rows, id_col), 1, f"{id_col} {kind}, {counts}, audit string, repaired_sha256 string")


def repaired_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: id, turn, role, text and the edit's letter.

    Turns of a conversation come in order within a partition; inserted ones have
    no number.  Input and edits are those of ``conversation_audits``.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    return _run(_in_order(rows, id_col), 0, f"{id_col} {kind}, turn long, role string, text string, edit string")
