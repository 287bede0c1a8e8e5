"""Repair of dialogues at the least cost, with an audit of every edit.

A sound dialogue is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Each turn can be kept, given another role or deleted, and turns without text can
be inserted. The cheapest way is found turn by turn: for each point at which a sound dialogue can
stand, the search keeps the cheapest edits that lead there.

These alternatives share their beginnings, so an edit sequence is a node linked to its prefix, and
each sequence exists once, found again by its rolling hash. Every node also links to its ancestors
2, 4, 8... edits back. Two equally cheap sequences are compared from the first edit in which they
differ, which these links find in a logarithmic number of steps. Edits that all alternatives share
are final: they leave memory with their turns, so a dialogue of any length can pass through a task.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Where a sound dialogue can stand, and where a turn of each role leads from there.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STEPS = {
    (START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER,
}
COMPLETE = (START, AFTER_ASSISTANT)
#: From any of the four points, an insertion and a deletion let a dialogue go on as from any other.
#: Alternatives that cost more than the cheapest by a greater margin can't win.
MARGIN = INSERT_COST + DELETE_COST

ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"
HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1
#: Turns that a task holds back before it looks for edits that have become final.
PENDING = 1024


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeated: bool

    @property
    def fault(self) -> str | None:
        said = self.text.rstrip(BLANKS)
        if not said:
            return "blank"
        if self.repeated:
            return "duplicate"
        return None if said[-1] in ".!?" else "truncated"


class Edits:
    """A sequence of edits: its last one, and links to its prefixes 1, 2, 4... edits shorter."""

    __slots__ = ("depth", "hash", "last", "shorter")

    def __init__(self, last: str = "", prefix: Edits | None = None, key: int = 0):
        self.last, self.hash, self.depth = last, key, prefix.depth + 1 if prefix else 0
        self.shorter = [prefix] if prefix else []
        while self.shorter and len(up := self.shorter[-1].shorter) >= len(self.shorter):
            self.shorter.append(up[len(self.shorter) - 1])

    def comes_before(self, other: Edits) -> bool:
        """Whether this sequence is less than ``other`` in ASCII order."""
        a, b = self.cut(other.depth), other.cut(self.depth)
        if a is b:
            return self.depth < other.depth
        for level in reversed(range(len(a.shorter))):
            # Taking the longest jump that still ends at different prefixes leads to the first difference.
            if level < len(a.shorter) and a.shorter[level] is not b.shorter[level]:
                a, b = a.shorter[level], b.shorter[level]
        return a.last < b.last

    def cut(self, depth: int) -> Edits:
        """The first ``depth`` edits, or all if there are no more."""
        at = self
        while at.depth > depth:
            at = at.shorter[(at.depth - depth).bit_length() - 1]
        return at

    def after(self, depth: int) -> str:
        """The edits beyond the first ``depth``."""
        letters, at = [], self
        while at.depth > depth:
            letters.append(at.last)
            at = at.shorter[0]
        return "".join(reversed(letters))


class Repair:
    """The search over one dialogue, fed turn by turn."""

    def __init__(self, modulus: int = HASH_MODULUS):
        self.modulus = modulus
        self.known: dict[int, Edits] = {}
        self.best = self.with_insertions({START: (0, Edits())})

    def extend(self, edits: Edits, letter: str) -> Edits:
        """``edits`` and one more. Equal hashes are checked; different sequences get different keys."""
        key = (edits.hash * HASH_BASE + ord(letter)) % self.modulus
        while found := self.known.get(key):
            if found.last == letter and found.shorter[0] is edits:
                return found
            key += 1
        self.known[key] = longer = Edits(letter, edits, key)
        return longer

    def offer(self, best: dict, state: int, cost: int, edits: Edits, letter: str) -> None:
        if state not in best or cost <= best[state][0]:
            longer = self.extend(edits, letter)
            if state not in best or cost < best[state][0] or longer.comes_before(best[state][1]):
                best[state] = cost, longer

    def with_insertions(self, best: dict) -> dict:
        for role, states in (("u", (START, AFTER_SYSTEM, AFTER_ASSISTANT)), ("a", (AFTER_USER,))):
            for state in states:
                if state in best:
                    cost, edits = best[state]
                    self.offer(best, STEPS[state, role], cost + INSERT_COST, edits, INSERT)
        least = min(cost for cost, _ in best.values())
        return {state: found for state, found in best.items() if found[0] <= least + MARGIN}

    def add(self, turn: Turn) -> None:
        fault, role, best = turn.fault, turn.role[:1], {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, edits) in self.best.items():
            self.offer(best, state, cost + DELETE_COST, edits, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            if (state, role) in STEPS:
                self.offer(best, STEPS[state, role], cost + extra, edits, KEEP)
            for other in ROLES:
                if (state, other) in STEPS:
                    self.offer(best, STEPS[state, other], cost + extra + REROLE_COST, edits, REROLE)
        self.best = self.with_insertions(best)

    def settle(self) -> str:
        """Take out the edits that all alternatives begin with."""
        ends = {state: edits.after(0) for state, (_, edits) in self.best.items()}
        first, last = min(ends.values()), max(ends.values())
        shared = next((i for i, (a, b) in enumerate(zip(first, last, strict=False)) if a != b), min(len(first), len(last)))
        self.known, root = {}, Edits()
        for state, letters in ends.items():
            edits = root
            for letter in letters[shared:]:
                edits = self.extend(edits, letter)
            self.best[state] = self.best[state][0], edits
        return first[:shared]

    def finish(self) -> tuple[int, str]:
        """The cost of the cheapest repair, and its edits that ``settle`` has not given yet."""
        best: dict = {}
        for state in COMPLETE:
            if state in self.best:
                cost, edits = self.best[state]
                if not best or cost < best["end"][0] or cost == best["end"][0] and edits.comes_before(best["end"][1]):
                    best["end"] = cost, edits
        cost, edits = best["end"]
        return cost, edits.after(0)


def apply_edits(edits: str, turns: deque[Turn], state: int) -> tuple[list[tuple[str, Turn]], int]:
    """Each edit with the turn it leaves or deletes, and where the dialogue stands after them."""
    done = []
    for letter in edits:
        turn = Turn(None, "", "", False) if letter == INSERT else turns.popleft()
        if letter != DELETE:
            role = turn.role[:1] if letter == KEEP else "a" if state == AFTER_USER else "u"
            state = STEPS[state, role]
            turn = turn if letter == KEEP else turn._replace(role=ROLES[role])
        done.append((letter, turn))
    return done, state


def repair_turns(turns: Iterator[Turn], pending: int = PENDING) -> Iterator[tuple[str, Turn] | int]:
    """The edits of one dialogue in order, each with its turn; last of all, their cost."""
    search, waiting, state, most = Repair(), deque(), START, pending
    for turn in turns:
        search.add(turn)
        waiting.append(turn)
        if len(waiting) >= most:
            done, state = apply_edits(search.settle(), waiting, state)
            yield from done
            most = 2 * len(waiting) + pending
    cost, letters = search.finish()
    yield from apply_edits(letters, waiting, state)[0]
    yield cost


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation one after the other, with repeats marked.

    Each conversation becomes one sorted stream in one task; sorting spills to disk where needed.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = turns.select(F.col("conv_id").alias("id"), F.col("turn").cast("long").alias("turn"), blank("role").alias("role"), blank("text").alias("text"))
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    marked = rows.repartition("id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("id", "turn", "role", "text", "repeated")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Turn(*row[1:]) for row in group)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit with the turn it leaves or deletes: ``conv_id, step, edit, turn, role, text``.

    ``step`` counts a conversation's edits from 1, and the rows whose ``edit`` is not ``D`` are the
    repaired dialogue. The rules for odd rows are those of :func:`repair_summaries`.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in conversations(batches):
            for step, edit in enumerate(repair_turns(group), 1):
                if not isinstance(edit, int):
                    yield conv_id, step, edit[0], *edit[1][:3]

    schema = StructType.fromDDL(f"conv_id {id_type}, step long, edit string, turn long, role string, text string")
    return ordered_turns(turns).mapInArrow(in_batches(rows, schema), schema)


def repair_summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns (conv_id, turn, role, text)`` on its faults and repair.

    Turns are taken by number, unnumbered ones first, those with equal numbers by role and text.
    ``gaps`` are the numbers missing between the first and the last. Each turn's first fault counts:
    ``blank`` text, ``duplicate`` of an earlier turn's role and text, ``truncated`` (its last
    character that isn't white space is none of ``.!?``). ``illegal`` counts neighbours whose
    roles can't follow each other. ``cost`` and ``audit`` are the cheapest repair's, one letter an
    edit: Keep (0), Rerole to user or assistant (3), Delete (4; the only choice for blank and
    duplicate turns), Insert a turn without text (3). Truncated turns that stay add 3. Of equally
    cheap repairs, the one with the least audit in ASCII order is taken. ``repaired_sha256`` is
    the digest of the repaired ``role:text`` lines.

    A null role or text counts as one space, so such turns have no legal role or are blank. A null
    ``conv_id`` is a conversation like others. An empty table gives no rows; other columns don't matter.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in conversations(batches):
            seen = dict.fromkeys(counts, 0)
            letters, digest, separator = [], hashlib.sha256(), b""
            for edit in repair_turns(watched(group, seen)):
                if isinstance(edit, int):
                    seen["cost"] = edit
                    continue
                letters.append(edit[0])
                if edit[0] != DELETE:
                    digest.update(separator + f"{edit[1].role}:{edit[1].text}".encode())
                    separator = b"\n"
            yield conv_id, *seen.values(), "".join(letters), digest.hexdigest()

    schema = StructType.fromDDL(f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    return ordered_turns(turns).mapInArrow(in_batches(rows, schema), schema)


def watched(turns: Iterator[Turn], seen: dict[str, int]) -> Iterator[Turn]:
    """Pass turns on, counting faults, gaps and roles out of order in ``seen``."""
    before = None
    for turn in turns:
        if turn.fault:
            seen[turn.fault] += 1
        if before:
            seen["illegal"] += before.role[:1] + turn.role[:1] not in ("su", "ua", "au")
            if before.turn is not None:
                seen["gaps"] += max(turn.turn - before.turn - 1, 0)
        before = turn
        yield turn


def in_batches(rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: StructType) -> Callable:
    """A function for ``mapInArrow`` that sends the rows on in batches."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(rows(batches), 1000):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return run
