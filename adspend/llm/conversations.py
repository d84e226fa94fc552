"""Repair the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take
turns, the assistant last.  Turns are kept, given the other role, or deleted,
and empty turns can be inserted.  Blank and repeated turns have to go.

The edits of a conversation are a shortest path through a graph whose nodes are
the turns read so far and what may come next.  A path's weight is one integer:
its high digits are the cost, and below them each edit has one digit, first
edits first, with zeros after the last.  The smallest integer is thus the
cheapest path and, among equals, the one whose letters come first in the
alphabet.  Equally dear paths to one node never begin with one another, as all
have one letter a turn and each further one costs something, so the smallest
stays the smallest whatever follows.

Turns stream through a task in order.  What all paths still open have in common
is settled, so its turns are given out at once and only the last few are held.
Of the turns before, a task keeps a digest each, to find repetitions.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspend.llm.batches import map_batches

WHITE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# what may come next -> initials of roles allowed there, and what comes after each
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
           AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
COMPLETE = (START, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

COST = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1
DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}  # in the order of the alphabet; 0 is no edit
LETTER = {digit: letter for letter, digit in DIGIT.items()}
BITS = 3
# From any node, another one's way on costs at most this much more: insert one turn, delete a system turn.
DETOUR = COST["I"] + COST["D"]


class Edit(NamedTuple):
    """One edit: ``turn``, ``fault`` and ``follows`` tell of the turn before the edit, ``role`` and ``text`` what is left."""
    conv_id: int | None
    step: int
    edit: str
    turn: int | None
    fault: str | None
    follows: bool | None  # whether its role may follow that of the turn before it
    role: str | None
    text: str | None


def faults(turns: Iterable[tuple[str, str]]) -> Iterator[str | None]:
    """The first fault of each turn (role, text) of a conversation."""
    seen = set()
    for role, text in turns:
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(WHITE)[-1:]
        yield BLANK if not end else DUPLICATE if key in seen else None if end in ".!?" else TRUNCATED
        seen.add(key)


class Paths:
    """The best path to each node that is still open, as integers with ``width`` digits for edits."""

    def __init__(self, width: int = 16):
        self.width, self.best = width, {START: 0}

    def longer(self, path: int, letter: str, more: int = 0) -> int:
        """A path with one more edit, in the digit after its last one."""
        digits = path & (1 << BITS * self.width) - 1
        free = ((digits & -digits).bit_length() - 1) // BITS if digits else self.width
        return path + (COST[letter] + more << BITS * self.width) + (DIGIT[letter] << BITS * (free - 1))

    def _offer(self, paths: dict[int, int], node: int, path: int) -> None:
        if node not in paths or path < paths[node]:
            paths[node] = path

    def inserted(self) -> dict[int, int]:
        """The best path to each node with any inserted turns at the end; more than two lead nowhere new."""
        paths = dict(self.best)
        for _ in range(2):
            for node, path in list(paths.items()):
                self._offer(paths, AFTER_ASSISTANT if node == AFTER_USER else AFTER_USER, self.longer(path, "I"))
        return paths

    def read(self, initial: str, fault: str | None) -> None:
        """Go on by one turn."""
        if any(path & (1 << BITS * 6) - 1 for path in self.best.values()):  # room for the edits of this turn
            self.best = {node: path << BITS * self.width for node, path in self.best.items()}
            self.width *= 2
        paths: dict[int, int] = {}
        for node, path in self.inserted().items():
            self._offer(paths, node, self.longer(path, "D"))
            if fault in (BLANK, DUPLICATE):
                continue
            more = TRUNCATED_COST if fault else 0
            self._offer(paths, AFTER_ASSISTANT if node == AFTER_USER else AFTER_USER, self.longer(path, "R", more))
            if initial in FOLLOWS[node]:
                self._offer(paths, FOLLOWS[node][initial], self.longer(path, "K", more))
        most = (min(paths.values()) >> BITS * self.width) + DETOUR
        self.best = {node: path for node, path in paths.items() if path >> BITS * self.width <= most}

    def settled(self) -> str:
        """Take off and return the first edits that all open paths share."""
        room = BITS * self.width
        digits = [path & (1 << room) - 1 for path in self.best.values()]
        differ, letters = 0, []
        for other in digits[1:]:
            differ |= digits[0] ^ other
        for k in range(self.width - 1, (differ.bit_length() - 1) // BITS, -1):
            digit = digits[0] >> BITS * k & (1 << BITS) - 1
            if not digit:
                break
            letters.append(LETTER[digit])
        if letters:
            self.best = {node: path >> room << room | (path << BITS * len(letters)) & (1 << room) - 1
                         for node, path in self.best.items()}
        return "".join(letters)

    def finish(self) -> str:
        """Close the conversation and return the edits not yet settled."""
        paths = self.inserted()
        self.best = {START: min(paths[node] for node in COMPLETE if node in paths)}
        return self.settled()


def edits(conv_id: int | None, turns: Iterable[tuple[int | None, str, str]]) -> Iterator[Edit]:
    """The cheapest edits of one conversation's turns (turn, role, text), in order."""
    paths, waiting, step, node, before = Paths(), deque(), 0, START, None

    def apply(letters: str) -> Iterator[Edit]:
        nonlocal step, node
        for letter in letters:
            turn, fault, follows, role, text = waiting.popleft() if letter != "I" else (None, None, None, "", "")
            if letter == "D":
                role = text = None
            else:
                initial = role[:1] if letter == "K" else "a" if node == AFTER_USER else "u"
                role = role if letter == "K" else ROLES[initial]
                node = FOLLOWS[node][initial]
            yield Edit(conv_id, step, letter, turn, fault, follows, role, text)
            step += 1

    first, second = _twice(turns)
    for (turn, role, text), fault in zip(first, faults((r, t) for _, r, t in second)):
        follows = None if before is None else before + role[:1] in ("su", "ua", "au")
        waiting.append((turn, fault, follows, role, text))
        before = role[:1]
        paths.read(before, fault)
        yield from apply(paths.settled())
    yield from apply(paths.finish())


def _twice(rows: Iterable) -> tuple[Iterator, Iterator]:
    """Two iterators over the same rows that are read in step."""
    held = deque()

    def first():
        for row in rows:
            held.append(row)
            yield row

    def second():
        while held:
            yield held.popleft()

    return first(), second()


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Edit]]]:
    """The edits of each conversation, from batches in order of conversation and turn."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, edits(conv_id, (row[1:] for row in own))


def _as_batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == most or size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one task, its turns in order: null turns first, equal ones by role and text."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return (turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), text("role"), text("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))


def edit_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations in ``turns`` (conv_id, turn, role, text), as rows of :class:`Edit`.

    Edits are K (keep), R (give the role ``user`` or ``assistant``), D (delete)
    and I (insert an empty turn).  The rows without D, by ``step``, are the
    repaired conversation.  A null role or text counts as one space; rows
    without conv_id are one conversation; repeated rows are repeated turns;
    other columns are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("fault", pa.string()), ("follows", pa.bool_()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_batches((e for _, own in _repaired(batches) for e in own), schema)

    return map_batches(_in_order(turns), run, "conv_id bigint, step bigint, edit string, turn bigint, fault string, "
                                              "follows boolean, role string, text string")


def summary(own: Iterable[Edit]) -> tuple:
    """Gaps, faults, illegal neighbours, cost, letters and the repaired text's SHA-256 of one conversation's edits."""
    count, letters, cost, illegal, kept = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [], 0, 0, 0
    low = high = None
    distinct, digest = 0, hashlib.sha256()
    for e in own:
        letters.append(e.edit)
        cost += COST[e.edit] + (TRUNCATED_COST if e.fault == TRUNCATED and e.edit != "D" else 0)
        illegal += e.follows is False
        if e.fault:
            count[e.fault] += 1
        if e.turn is not None:  # turns ascend
            low, distinct, high = e.turn if low is None else low, distinct + (e.turn != high), e.turn
        if e.edit != "D":
            digest.update(f"{chr(10) if kept else ''}{e.role}:{e.text}".encode())
            kept += 1
    gaps = 0 if low is None else high - low + 1 - distinct
    return gaps, *count.values(), illegal, cost, "".join(letters), digest.hexdigest()


SUMMARY = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation: what :func:`edit_turns` finds and does, and a checksum of ``role:text`` lines."""
    names = [c.split() for c in SUMMARY.split(", ")]
    schema = pa.schema([(n, pa.int64() if t == "bigint" else pa.string()) for n, t in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_batches(((conv_id, *summary(own)) for conv_id, own in _repaired(batches)), schema)

    return map_batches(_in_order(turns), run, SUMMARY)
