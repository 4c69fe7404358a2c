"""Repair of conversations whose turns are missing, empty, repeated or under the wrong role.

A sound conversation is an optional system turn, then user and assistant in turn, at least once. The turns are aligned to
every feasible length of that pattern by edit distance. A known solution bounds how far an alignment may stray from the
diagonal, so a nearly sound conversation costs little more than one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1      # costs of the edits, and of leaving a text without its end
SEGMENT = 512                                       # turns aligned at once
_SPACE = " \t\n\v\f\r"
_NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
_ROLES = {"u": "user", "a": "assistant"}
_FAR = 1 << 60


@dataclass
class Turn:
    initial: str        # of the role
    unfit: bool         # blank or a repetition: has to go
    cut_short: bool


class Alignment:
    """Turns against the pattern that ends with role ``last`` ('u' or 'a'; else nothing of the pattern is left)."""

    def __init__(self, turns: Sequence[Turn], last: str, bound: int):
        self.turns, self.last = turns, last
        # What a solution may spend beyond the costs that none avoids, in steps away from the diagonal.
        room = max(0, bound - sum(DELETE if t.unfit else CUT_SHORT if t.cut_short else 0 for t in turns)) // 2
        widest = room if last in _ROLES else 0
        # costs[i][r]: of turns i and later against the last r roles of the pattern
        self.costs: list[dict[int, int]] = [{r: INSERT * r for r in range(widest + 1)}]
        fit = 0
        for turn in reversed(turns):
            fit += not turn.unfit
            below, row, before = self.costs[-1], {}, _FAR
            for r in range(max(0, fit - room), fit + room + 1) if last in _ROLES else (0,):
                best = min(below.get(r, _FAR) + DELETE, before + INSERT)
                if r and not turn.unfit:
                    best = min(best, below.get(r - 1, _FAR) + self._step(turn, r))
                row[r] = before = best
            self.costs.append(row)
        self.costs.reverse()

    def role(self, r: int) -> str:
        """The role that stands r places before the end of the pattern, 1 being the last."""
        return self.last if r % 2 else _NEXT[self.last]

    def _step(self, turn: Turn, r: int) -> int:
        return (turn.initial != self.role(r)) * REROLE + turn.cut_short * CUT_SHORT

    def audit(self, i: int, r: int) -> str:
        """The cheapest edits from turn i and r roles before the end on; of equally cheap ones the first in order."""
        out = []
        while i < len(self.turns) or r:
            cost = self.costs[i][r]
            if i < len(self.turns) and self.costs[i + 1].get(r, _FAR) + DELETE == cost:
                out.append("D")
                i += 1
            elif r and self.costs[i].get(r - 1, _FAR) + INSERT == cost:
                out.append("I")
                r -= 1
            else:
                out.append("K" if self.turns[i].initial == self.role(r) else "R")
                i, r = i + 1, r - 1
        return "".join(out)


def _openings(turns: Sequence[Turn], state: str, bound: int) -> Iterator[tuple[int, int, str, str]]:
    """(turns used, cost, edits, state): nothing, or a system turn that opens the conversation."""
    yield 0, 0, "", state
    if state == "":
        for i, turn in enumerate(turns):
            if DELETE * i > bound:
                break
            if turn.initial == "s" and not turn.unfit:
                yield i + 1, DELETE * i + turn.cut_short * CUT_SHORT, "D" * i + "K", "s"


def _known_cost(turns: Sequence[Turn], state: str) -> int:
    """Cost of giving each fit turn the role that is due, and one more at the end where the pattern needs it."""
    cost = INSERT
    for turn in turns:
        if turn.unfit:
            cost += DELETE
        else:
            keep = turn.initial == _NEXT[state] or (turn.initial == "s" and state == "")
            state = turn.initial if keep else _NEXT[state]
            cost += (not keep) * REROLE + turn.cut_short * CUT_SHORT
    return cost + (INSERT if state == "s" else 0)


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """(cost, edits), an edit being K (keep), R (other role), D (delete) or I (insert an empty turn).

    Longer conversations are aligned in segments, for each role that a segment may begin after and end with, so memory
    stays bounded and the result is still the cheapest of all.
    """
    reached = {"": (0, "")}
    for begin in range(0, max(len(turns), 1), SEGMENT):
        part, after = turns[begin: begin + SEGMENT], {}
        ends = ("", "a") if begin + SEGMENT >= len(turns) else ("", "s", "u", "a")
        bound = max(_known_cost(part, state) for state in reached)
        for end in ends:
            aligned = Alignment(part, end, bound)
            found = []
            for state, (cost, audit) in reached.items():
                for used, more, edits, now in _openings(part, state, bound + DELETE * len(part) * (end in ("", "s"))):
                    for r, rest in aligned.costs[used].items():
                        if rest < _FAR and (now == end if r == 0 else aligned.role(r) == _NEXT[now]):
                            found.append((cost + more + rest, audit + edits, used, r))
            least = min((f[0] for f in found), default=None)
            if found:
                after[end] = least, min(edits + aligned.audit(used, r) for cost, edits, used, r in found if cost == least)
        reached = after
    return min(reached.values())


def apply_edits(rows: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) that the edits leave."""
    out, at, state = [], 0, ""
    for edit in edits:
        role, text = rows[at] if edit != "I" else ("", "")
        at += edit != "I"
        if edit != "D":
            role = role if edit == "K" else _ROLES[_NEXT[state]]
            out.append((role, text))
            state = role[:1]
    return out


def repair_one(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, turns) of one conversation's (turn, role, text)."""
    rows = sorted((n is not None, n or 0, " " if role is None else role, " " if text is None else text) for n, role, text in rows)
    numbers = {n for known, n, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    said, seen, turns, counts = [row[2:] for row in rows], set(), [], [0, 0, 0]
    for role, text in said:
        end = text.rstrip(_SPACE)[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append(Turn(role[:1], fault in (0, 1), fault == 2))
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(turns)
    return gaps, *counts, illegal, cost, audit, apply_edits(said, audit)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIRED = StructType([StructField(c, LongType()) for c in _COUNTS] + [StructField("audit", StringType()), StructField(
    "turns", ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())])))])


@F.arrow_udf(_REPAIRED)
def _repaired(conversations: pa.Array) -> pa.Array:
    values, ends = conversations.flatten(), conversations.value_lengths().to_pylist()
    rows, at, found = list(zip(*(values.field(i).to_pylist() for i in range(3)))), 0, []
    for n in ends:
        found.append(repair_one(rows[at: at + n]))
        at += n
    columns = list(zip(*found)) or [()] * 8
    offsets, flat = [0], []
    for turns in columns[7]:
        flat.extend(turns)
        offsets.append(len(flat))
    pairs = pa.StructArray.from_arrays([pa.array([t[i] for t in flat], pa.string()) for i in range(2)], ["role", "text"])
    return pa.StructArray.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)], _REPAIRED.names)


def repair(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           present: Column | None = None) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and the repaired turns.

    rows holds a row for each turn. Turns are taken in order, unnumbered ones first and equal numbers by role and text; a null
    role or text counts as one blank. gaps: numbers missing between the first and last turn. blank, duplicate, truncated: turns
    without text, said before under the same role, or without an end sign, each counted for its first fault. illegal:
    neighbours whose roles don't follow each other. Rows for which ``present`` doesn't hold are left out, but a conversation
    that only has such rows still gets its row, without turns. Rows without a key form one conversation. A conversation
    is one value here, as a document is, and has to fit in a task's memory.
    """
    said = F.struct(F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    taken = said if present is None else F.when(present, said)
    grouped = rows.select(F.col(key).alias(key), taken.alias("said")).groupBy(key).agg(F.collect_list("said").alias("said"))
    return grouped.select(key, _repaired("said").alias("found")).select(key, "found.*")
