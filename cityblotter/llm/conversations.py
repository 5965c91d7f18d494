"""Repair of conversations: the cheapest edits after which users and assistants take turns.

A repaired conversation is empty or has roles that start with the letters ``(s?(ua)+)?``: an opening system turn if there is
one, then user and assistant in turn. Each turn is kept, given another role or deleted, and empty turns may be inserted.

The cheapest edits come from a depth-first branch-and-bound search. An explicit stack holds prefixes of edits. A prefix is
given up when its cost and the least that the turns after it must cost exceed the best complete repair, or when another
prefix came to the same turn and state for less. The search is over when the stack is empty, which proves the result.
Long conversations are searched a block of turns at a time, from the best prefix for each state; what all of these prefixes
begin with is settled and leaves the memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLOCK = 16
# What may follow in each state, as the letter of a role and the next state. Only the first and the last state may end it.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT_TURN = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ENDS = (START, ASSISTANT)
# From any state two inserted turns lead to where every continuation is possible.
SLACK = 2 * INSERT
ROLES = {"u": "user", "a": "assistant"}

Prefix = tuple[int, str]  # cost and the edits' letters


def _least_cost(turn: str) -> int:
    return min(DELETE, CUT_OFF if turn.isupper() else REROLE if turn == "o" else KEEP) if turn != "x" else DELETE


def cheapest_edits(turns: str, before: tuple[tuple[int, Prefix], ...] = ((START, (0, "")),), last: bool = True) -> dict[int, Prefix]:
    """For each state after ``turns`` the cheapest edits that lead there; of equally cheap ones the first in text order.

    A turn is a letter: ``x`` must be deleted, ``s``, ``u`` and ``a`` are roles and ``o`` any other, in upper case if the text
    is cut off. ``before`` holds the states and prefixes to start from. With ``last`` only complete repairs count.
    """
    n = len(turns)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + _least_cost(turns[i])
    known: dict[tuple[int, int], Prefix] = {}
    best: dict[int, Prefix] = {}
    limit = float("inf")
    stack = [(0, state, *prefix) for state, prefix in before]
    while stack:
        i, state, cost, edits = stack.pop()
        if cost + least[i] > limit or (i, state) in known and known[i, state] <= (cost, edits):
            continue
        known[i, state] = cost, edits
        if i == n and (not last or state in ENDS):
            best[state] = cost, edits
            limit = min(limit, cost + (0 if last else SLACK))
        following = FOLLOWS[state][NEXT_TURN[state]]
        stack.append((i, following, cost + INSERT, edits + "I"))
        if i == n:
            continue
        stack.append((i + 1, state, cost + DELETE, edits + "D"))
        role = turns[i].lower()
        if role != "x":
            extra = CUT_OFF if turns[i].isupper() else 0
            stack.append((i + 1, following, cost + REROLE + extra, edits + "R"))
            if role in FOLLOWS[state]:
                stack.append((i + 1, FOLLOWS[state][role], cost + KEEP + extra, edits + "K"))
    return best


# Most conversations are short, and many have the same roles and faults.
_whole_conversation = lru_cache(1 << 16)(cheapest_edits)


class _Conversation:
    """One conversation as its turns come in: what is settled leaves, the rest waits."""

    def __init__(self):
        self.before: dict[int, Prefix] = {START: (0, "")}
        self.new: list[str] = []       # letters of turns not yet searched
        self.open: list[tuple] = []    # role and text of turns whose edit isn't settled
        self.state = START

    def add(self, letter: str, role: str, text: str) -> Iterator[tuple]:
        self.new.append(letter)
        self.open.append((role, text))
        if len(self.new) > BLOCK:
            self.before = cheapest_edits("".join(self.new), tuple(self.before.items()), False)
            self.new = []
            done = commonprefix([edits for _, edits in self.before.values()])
            self.before = {state: (cost, edits[len(done):]) for state, (cost, edits) in self.before.items()}
            yield from self._settle(done)

    def end(self) -> tuple[int, Iterator[tuple]]:
        turns = "".join(self.new)
        found = _whole_conversation(turns) if self.before == {START: (0, "")} else cheapest_edits(turns, tuple(self.before.items()))
        cost, edits = min(found.values())
        return cost, self._settle(edits)

    def _settle(self, edits: str) -> Iterator[tuple]:
        turns = iter(self.open[:len(edits) - edits.count("I")])
        self.open = self.open[len(edits) - edits.count("I"):]
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit != "D":
                letter = role[0] if edit == "K" else NEXT_TURN[self.state]
                role = role if edit == "K" else ROLES[letter]
                self.state = FOLLOWS[self.state][letter]
            yield edit, role, text


def _faults(turns: DataFrame) -> DataFrame:
    """Turns in order with ``fault``: the first of blank, duplicate and truncated that applies."""
    space = r"\x20\x09-\x0D"
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    turns = turns.withColumn("copy", F.row_number().over(same) > 1)
    fault = (F.when(~F.col("text").rlike(f"[^{space}]"), "blank").when(F.col("copy"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), "truncated").otherwise(""))
    return (turns.select("conv_id", "turn", "role", "text", "copy", fault.alias("fault")).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy").drop("copy"))


def _letter(role: str, fault: str) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault == "truncated" else letter


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
TURNS = "conv_id long, place long, edit string, role string, text string"


def _run(report: bool):
    """Repaired turns, or one line about each conversation; partitions hold whole conversations in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                            ("audit", pa.string()), ("repaired_sha256", pa.string())] if report else
                           [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        rows: list[tuple] = []
        now, key = None, object()
        digest = audit = faults = place = illegal = first = last = distinct = initial = None

        def put(settled: Iterator[tuple]) -> None:
            nonlocal place
            for edit, role, text in settled:
                audit.append(edit)
                if edit != "D":
                    if report:
                        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                    else:
                        rows.append((key, place, edit, role, text))
                    place += 1

        def close() -> None:
            if now is not None:
                cost, settled = now.end()
                put(settled)
                if report:
                    gaps = last - first + 1 - distinct if distinct else 0
                    rows.append((key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()))

        for batch in batches:
            for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv != key:
                    close()
                    now, key, digest, audit, place = _Conversation(), conv, hashlib.sha256(), [], 0
                    faults, illegal, first, last, distinct, initial = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}, 0, None, None, 0, None
                faults[fault] += 1
                illegal += initial is not None and initial + role[:1] not in ("su", "ua", "au")
                initial = role[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                put(now.add(_letter(role, fault), role, text))
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
                rows.clear()
        close()
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns of one conversation follow by ``turn`` (NULL first), then
    role and text. Keeping a turn costs nothing, another role 1, deleting it 2, an inserted empty turn 5 and a cut-off turn that
    stays 5 more; blank turns and copies of an earlier turn must go. Returns ``conv_id``, ``place`` in the conversation from 0,
    ``edit`` (K kept, R given another role, I inserted), ``role`` and ``text``. NULL roles and texts count as empty, a NULL
    ``conv_id`` is a conversation like others, repeated rows are copies, other columns are ignored. A conversation lies in one
    task, which holds the turns that aren't settled yet, not all of them.
    """
    return _faults(turns).mapInArrow(_run(False), TURNS)


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation on its faults and on the repair that :func:`repair_conversations` makes.

    ``gaps`` counts missing numbers between the first and the last turn; ``blank``, ``duplicate`` and ``truncated`` turns count
    under the first fault that they have; ``illegal`` counts neighbours whose roles can't follow each other. ``audit`` has a
    letter for each edit (K, R, D, I) and ``repaired_sha256`` is a digest of the repaired ``role:text`` lines.
    """
    return _faults(turns).mapInArrow(_run(True), REPORT)
