"""Conversations brought into the order that training needs, with the cheapest edits.

A repaired conversation is empty, or holds user and assistant turns in
alternation, the user first and the assistant last, with at most one system
turn before them. Every turn is kept as it is (free), given the role that is
due (2) or deleted (3); empty turns of the role that is due can be inserted
anywhere (2). Blank turns and repeated ones must go; a cut-off turn that stays
costs 1 more. Of several cheapest repairs the one whose edits read least as
text (D, I, K, R) is chosen.

The costs to go from each of four states (which role came last) follow from
those of the next turn. Storing them for every turn is not needed: they are
stored at checkpoints only, and the block between two checkpoints is computed
again on the way forward, which then picks the edits. This is done on two
levels:

* A conversation is cut into pieces. Each piece is first reduced to a small
  table of costs between its two ends; from these follow the costs to go at
  the end of each piece. The pieces are then repaired independently, for each
  state that they may be entered in, and the right state is picked last. So no
  task holds a whole conversation, however long it is.
* Inside a piece, checkpoints lie as many turns apart as there are checkpoints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from taxilens.llm.tables import settle

#: A piece holds at most 2 ** PIECE_BITS turns.
PIECE_BITS = 14
FAULTS = ("", "blank", "duplicate", "truncated")
RETITLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: nothing yet, then the role of the last turn that stays.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a turn of the role that is due.
DUE = (USER, USER, ASSISTANT, USER)
#: The state after a turn that is kept, by the state before and the initial of its role.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEVER = 1 << 60

Costs = tuple[int, ...]


def _with_inserts(costs: Iterable[int]) -> Costs:
    """Costs to go if turns of the role that is due may be inserted first."""
    costs = tuple(costs)
    return tuple(
        min(costs[s], INSERT + costs[DUE[s]], 2 * INSERT + costs[DUE[DUE[s]]], NEVER) for s in STATES
    )


#: Costs to go at the end of a conversation, which may be empty or end with the assistant.
AT_END = _with_inserts((0, NEVER, NEVER, 0))


def _edits(initial: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit, its cost and the state after it, in the order of the edits' letters.

    ``U`` and ``A`` stand for a turn that becomes one of the user or the assistant.
    """
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        if (state, initial) in KEPT:
            yield "K", extra, KEPT[state, initial]
        yield "UA"[DUE[state] == ASSISTANT], RETITLE + extra, DUE[state]


@cache
def _step_back(initial: str, fault: str, after: Costs) -> tuple[Costs, int]:
    """Costs to go before a turn, less their minimum, and that minimum.

    Without the minimum only few different costs occur, so each is computed once.
    """
    costs = _with_inserts(min(cost + after[to] for _, cost, to in _edits(initial, fault, s)) for s in STATES)
    least = min(costs)
    return tuple(NEVER if c >= NEVER else c - least for c in costs), least


@cache
def _step_forward(initial: str, fault: str, after: Costs, state: int) -> tuple[str, int]:
    """The edits at a turn, inserts before it included, and the state after it.

    An inserted turn is ``u`` or ``a``. Deleting comes before inserting, and inserting before all else.
    """
    before, least = _step_back(initial, fault, after)
    inserted = ""
    while True:
        left = before[state] + least
        options = [(edit, to) for edit, cost, to in _edits(initial, fault, state) if cost + after[to] == left]
        if (options and options[0][0] == "D") or before[DUE[state]] + INSERT != before[state]:
            return inserted + options[0][0], options[0][1]
        state = DUE[state]
        inserted += "ua"[state == ASSISTANT]


def _inserts_at_end(state: int) -> str:
    inserted = ""
    while state in (SYSTEM, USER):
        state = DUE[state]
        inserted += "ua"[state == ASSISTANT]
    return inserted


def costs_between(turns: list[tuple[str, str]]) -> list[int]:
    """Cheapest costs from each state before ``turns`` (initial, fault) to each state after them, row by row."""
    columns = []
    for target in STATES:
        costs, total = _with_inserts(0 if s == target else NEVER for s in STATES), 0
        for initial, fault in reversed(turns):
            costs, least = _step_back(initial, fault, costs)
            total += least
        columns.append([min(NEVER, c + total) for c in costs])
    return [columns[to][start] for start in STATES for to in STATES]


def repair_piece(turns: list[tuple[str, str]], after: Costs, last: bool) -> tuple[list[list[str]], list[int]]:
    """For each turn its edits by the state that the piece is entered in, and the states it is left in.

    ``after`` holds the costs to go behind the piece; ``last`` tells that the conversation ends there.
    """
    block = isqrt(len(turns)) + 1
    starts = range(0, len(turns), block)
    checkpoints, costs = {}, after
    for start in reversed(starts):
        checkpoints[start] = costs
        for initial, fault in reversed(turns[start : start + block]):
            costs, _ = _step_back(initial, fault, costs)
    edits, states = [], list(STATES)
    for start in starts:
        own, behind = turns[start : start + block], [checkpoints[start]]
        for initial, fault in own[:0:-1]:
            behind.append(_step_back(initial, fault, behind[-1])[0])
        for initial, fault in own:
            costs = behind.pop()
            taken = [_step_forward(initial, fault, costs, state) for state in states]
            edits.append([edit for edit, _ in taken])
            states = [state for _, state in taken]
    if last:
        edits[-1] = [edit + _inserts_at_end(state) for edit, state in zip(edits[-1], states, strict=True)]
    return edits, states


def _less_minimum(costs: Iterable[int]) -> Costs:
    costs = [min(NEVER, c) for c in costs]
    return tuple(NEVER if c == NEVER else c - min(costs) for c in costs)


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _costs_behind(tables: pd.Series) -> pd.Series:
    """Costs to go behind each piece of a conversation, from the costs between the ends of its pieces."""

    def behind(pieces) -> list[list[int]]:
        found = [AT_END]
        for table in pieces[:0:-1]:
            costs = np.minimum(np.asarray(table).reshape(4, 4) + np.array(found[-1]), NEVER).min(axis=1)
            found.append(_less_minimum(costs.tolist()))
        return [list(costs) for costs in reversed(found)]

    return tables.map(behind)


@F.pandas_udf(ArrayType(IntegerType()))
def _entered_in(exits: pd.Series) -> pd.Series:
    """The state that each piece of a conversation is entered in, from the states that the pieces are left in."""

    def entered(pieces) -> list[int]:
        states = [START]
        for left_in in pieces[:-1]:
            states.append(int(left_in[states[-1]]))
        return states

    return exits.map(entered)


def _by_piece(pieces: DataFrame, value: str, fold, name: str) -> DataFrame:
    """``conv, piece, name, last`` from a fold over the values of all pieces of a conversation in their order."""
    gathered = pieces.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("piece", value))).alias("pieces"))
    folded = gathered.withColumn("folded", fold(F.col(f"pieces.{value}")))
    pairs = folded.select("conv", F.size("pieces").alias("n"), F.posexplode(F.arrays_zip("pieces.piece", "folded")))
    return pairs.select(
        "conv", F.col("col.piece").alias("piece"), F.col("col.folded").alias(name), (F.col("pos") == F.col("n") - 1).alias("last")
    )


def _conversations(piece: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[tuple[str, str]]]]:
    """The conversations in a piece of the table, each with the initials and faults of its turns."""
    piece = piece.sort_values("row")
    cuts = [0, *(np.flatnonzero(np.diff(piece["conv"])) + 1).tolist(), len(piece)]
    initials, faults = piece["initial"].tolist(), piece["fault"].tolist()
    for low, high in zip(cuts, cuts[1:], strict=False):
        yield piece.iloc[low:high], list(zip(initials[low:high], faults[low:high], strict=True))


def number_turns(turns: DataFrame, piece_bits: int = PIECE_BITS) -> DataFrame:
    """``turns`` in their order as ``row``, cut into ``piece``s, with the ``fault`` of each; stored.

    Turns of equal number are ordered by role and text; a NULL number comes
    first. A NULL role or text counts as one space.
    """
    blank_if_null = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", blank_if_null("role"), blank_if_null("text"))
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = settle(rows.withColumn("row", F.monotonically_increasing_id()))
    first = rows.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("row").alias("row"))
    first = first.select("row", F.lit(True).alias("first"))
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(ending == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated").otherwise("")
    )
    return settle(rows.join(first, "row", "left").select(
        "conv_id", "turn", "role", "text", "row", F.shiftright("row", piece_bits).alias("piece"), fault.alias("fault")
    ))


def repair_conversations(turns: DataFrame, piece_bits: int = PIECE_BITS) -> DataFrame:
    """Every row of ``turns`` (``conv_id, turn, role, text``) with what becomes of it.

    Adds its place ``row``, its ``fault`` (empty if none), its ``edits``
    (K, R, D, and I for each turn inserted beside it) and the turns that stand
    in its place, ``repaired`` as an array of ``role, text``. Rows in the order
    of ``row`` give the repaired conversation. NULLs count as one space; rows
    with a NULL ``conv_id`` form one conversation. Columns beside the four are
    ignored, and an empty table gives no rows.
    """
    rows = number_turns(turns, piece_bits)
    short = rows.select(
        "piece", "row", F.xxhash64("conv_id").alias("conv"), F.substring("role", 1, 1).alias("initial"), "fault"
    )

    def reduce(piece: pd.DataFrame) -> pd.DataFrame:
        found = [(own["conv"].iloc[0], own["piece"].iloc[0], costs_between(turns)) for own, turns in _conversations(piece)]
        return pd.DataFrame(found, columns=["conv", "piece", "costs"])

    def repair(piece: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        behind = {conv: (tuple(map(int, costs)), last) for conv, costs, last in zip(ends["conv"], ends["behind"], ends["last"])}
        parts = []
        for own, turns in _conversations(piece):
            edits, states = repair_piece(turns, *behind[own["conv"].iloc[0]])
            parts.append(own[["row", "conv", "piece"]].assign(edits=edits, exits=[None] * (len(own) - 1) + [states]))
        return pd.concat(parts)

    reduced = short.groupBy("piece").applyInPandas(reduce, "conv long, piece long, costs array<long>")
    ends = _by_piece(reduced, "costs", _costs_behind, "behind")
    edited = settle(short.groupBy("piece").cogroup(ends.groupBy("piece")).applyInPandas(
        repair, "row long, conv long, piece long, edits array<string>, exits array<int>"
    ))
    entered = _by_piece(edited.where("exits is not null"), "exits", _entered_in, "state")
    chosen = edited.join(entered, ["conv", "piece"]).select("row", F.get("edits", F.col("state")).alias("edits"))
    return rows.join(chosen, "row").select(
        "conv_id", "turn", "role", "text", "row", "fault",
        F.translate("edits", "uaUA", "IIRR").alias("edits"), _repaired(F.col("edits")).alias("repaired"),
    )


def _repaired(edits: Column) -> Column:
    """The turns that stand in the place of one."""
    turn = lambda role, text: F.struct(role.alias("role"), text.alias("text"))

    def become(edit: Column) -> Column:
        role = F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant")
        return turn(role, F.when(edit.isin("u", "a"), "").otherwise(F.col("text")))

    return F.transform(F.filter(F.split(edits, ""), lambda edit: ~edit.isin("D", "")), become)


_REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class _Report:
    """Counts and digests of one conversation, whose turns pass by in their order."""

    def __init__(self, conv_id):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(FAULTS, 0), 0, 0
        self.turns, self.first, self.last = 0, None, None
        self.initial, self.audit, self.digest, self.lines = None, [], hashlib.sha256(), 0

    def add(self, turn, initial: str, fault: str, edits: str, lines) -> None:
        self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if not pd.isna(turn) and turn != self.last:
            self.turns, self.last = self.turns + 1, int(turn)
            self.first = self.last if self.first is None else self.first
        self.cost += DELETE * edits.count("D") + RETITLE * edits.count("R") + INSERT * edits.count("I")
        self.cost += CUT_OFF * (fault == "truncated" and "D" not in edits)
        self.audit.append(edits)
        for line in lines:
            self.digest.update(("\n" * (self.lines > 0) + line).encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        faults = (self.faults[name] for name in FAULTS[1:])
        return self.conv_id, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def report_repairs(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: missing turn numbers, faults, cost, edits and a digest.

    ``illegal`` counts neighbouring turns whose roles must not follow each
    other. A conversation without turns has zeros and the digest of an empty
    text. Turns pass through a task in their order and are not gathered, so a
    long conversation takes no more memory than a short one, but for its edits.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in batch.itertuples(index=False, name=None):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Report(conv_id)
                current.add(*turn)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    names = [field.split()[0] for field in _REPORT.split(", ")]
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    ordered = repaired.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "row")
    found = ordered.select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "edits", lines.alias("lines")
    ).mapInPandas(rows, _REPORT)
    known = conversations.select("conv_id").distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return known.join(found, "conv_id", "left").fillna(0).fillna(empty)
