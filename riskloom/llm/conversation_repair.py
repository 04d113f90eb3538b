"""Repairs the order of speakers in conversations at the least cost.

A repaired conversation is empty, or an optional system message followed by pairs of a user's and an assistant's message.
Every message is kept, deleted or given to the other speaker, and empty messages may be inserted. What a message costs
depends only on its symbol (its role and fault) and on the message before it, so each symbol is a small matrix of costs
between four states, and matrices multiply with (min, +). Equal symbols in a row take the powers of one matrix, squared up
and remembered.

A conversation may be of any length: messages are numbered in one global order and handled in blocks of
``BLOCK_MESSAGES``. Conversations that cross blocks are summed up to one matrix per block, from which every block learns
what follows it and in which state it begins; only then are the edits themselves worked out, again block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrow_groups import prepare_workers
from riskloom.session import cut_lineage

BLOCK_MESSAGES = 1 << 16
SPACES = " \t\n\x0b\x0c\r"
# Costs by edit: delete, insert, keep, give to the other speaker; and of a message that stays without its end.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
UNFINISHED_COST = 3
LEGAL_PAIRS = ("su", "ua", "au")

# States: nothing yet, after the system's, a user's and an assistant's message. What must be inserted to end there.
START, SYSTEM, USER, ASSISTANT = range(4)
MISSING_AT_END = (0, 2, 1, 0)
AT_END = tuple(float(COSTS["I"] * missing) for missing in MISSING_AT_END)

State = int
Ahead = tuple[float, ...]


def _speaks(state: State) -> State:
    """The state after the next user's or assistant's message."""
    return ASSISTANT if state == USER else USER


def _choices(symbol: str, state: State) -> Iterator[tuple[str, int, State]]:
    """Edits that a message allows, their costs and next states. ``x`` must go; capital symbols lack their end."""
    yield "D", COSTS["D"], state
    if symbol != "x":
        unfinished = UNFINISHED_COST if symbol.isupper() else 0
        kept = {"s": SYSTEM if state == START else None, "u": USER if state != USER else None,
                "a": ASSISTANT if state == USER else None}.get(symbol.lower())
        if kept is not None:
            yield "K", COSTS["K"] + unfinished, kept
        yield "R", COSTS["R"] + unfinished, _speaks(state)


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> np.ndarray:
    """Least costs from state to state over ``2**exponent`` messages with this symbol, with insertions before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return (half[:, :, None] + half).min(axis=1)
    costs = np.full((4, 4), np.inf)
    for state in range(4):
        at, inserted = state, 0
        for _ in range(3):
            for _, cost, after in _choices(symbol, at):
                costs[state, after] = min(costs[state, after], inserted + cost)
            at, inserted = _speaks(at), inserted + COSTS["I"]
    return costs


@lru_cache(maxsize=1 << 16)
def _before(symbol: str, length: int, ahead: Ahead) -> Ahead:
    """Least cost to the end from each state before a run, given those after it."""
    costs = np.array(ahead)
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            costs = (_power(symbol, exponent) + costs).min(axis=1)
    return tuple(costs.tolist())


def _relative(ahead: Ahead) -> Ahead:
    """Costs less the smallest of them: choices stay the same, and few different ones are left to remember."""
    least = min(ahead)
    return tuple(cost - least for cost in ahead)


@lru_cache(maxsize=1 << 10)
def _unrolled(symbol: str, length: int, state: State, ahead: Ahead) -> tuple[str, State]:
    """Cheapest edits of a run, of several the first in alphabetical order, and the state after them."""
    if length > 1:
        half = length // 2
        first, state = _unrolled(symbol, half, state, _relative(_before(symbol, length - half, ahead)))
        second, state = _unrolled(symbol, length - half, state, ahead)
        return first + second, state
    here, edits = _before(symbol, 1, ahead), ""
    while not edits or edits[-1] == "I":
        options = [(edit, after) for edit, cost, after in _choices(symbol, state) if cost + ahead[after] == here[state]]
        if COSTS["I"] + here[_speaks(state)] == here[state]:
            options.append(("I", _speaks(state)))
        edit, state = min(options)
        edits += edit
    return edits, state


def _runs(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(run))) for symbol, run in groupby(symbols)]


def costs_before(symbols: str, ahead: Ahead = AT_END) -> Ahead:
    """Least cost to the end from each state before some messages, given those after them."""
    for symbol, length in reversed(_runs(symbols)):
        ahead = _before(symbol, length, ahead)
    return ahead


def cheapest_edits(symbols: str, state: State = START, ahead: Ahead = AT_END) -> tuple[str, State]:
    """Edits of some messages, D, I, K or R, and the state after them."""
    runs, after = _runs(symbols), [ahead]
    for symbol, length in reversed(runs[1:]):
        after.append(_before(symbol, length, after[-1]))
    edits = []
    for (symbol, length), costs in zip(runs, reversed(after)):
        part, state = _unrolled(symbol, length, state, _relative(costs))
        edits.append(part)
    return "".join(edits), state


# ------------------------------------------------------------------------------------------- messages in order

def _ordered_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages without their texts, numbered in order (``place``), with symbol, fault and ``repeats``."""
    trimmed = F.rtrim("text", F.lit(SPACES))
    lines = messages.select(
        "conv_id", "turn", "role", "print", (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("unfinished"))
    # Equal rows become one, so that thousands of copies cost as much as two.
    distinct = cut_lineage(lines.groupBy("conv_id", "turn", "role", "print", "blank", "unfinished").agg(
        (F.count("*") - 1).alias("repeats")))
    first = distinct.groupBy("conv_id", "role", "print").agg(
        F.count("*").alias("turns"), F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
    again = cut_lineage(first.where("turns > 1").select(
        F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("print").alias("_print"), "first.turn"
    ).withColumnRenamed("turn", "_turn"))
    met = distinct.join(again, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
                        & (F.col("print") == F.col("_print")), "left")
    repeated = F.col("_print").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_turn"))
    fault = (F.when(F.col("blank"), "blank").when(repeated, "duplicate").when(F.col("unfinished"), "truncated"))
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return cut_lineage(
        met.withColumn("fault", fault).select(
            "conv_id", "turn", "role", "print", "repeats", "fault",
            F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(symbol))
            .otherwise(symbol).alias("symbol"))
        .orderBy("conv_id", "turn", "role", "print").withColumn("place", F.monotonically_increasing_id())
        .withColumn("block", F.expr(f"place div {BLOCK_MESSAGES}")))


def _conversations(block: pa.Table) -> Iterator[tuple[object, int, str]]:
    """Conversation, first row and symbols of each conversation in an ordered block."""
    row, symbols = 0, "".join(block["symbol"].to_pylist())
    for conversation, rows in groupby(block["conv_id"].to_pylist()):
        size = len(list(rows))
        yield conversation, row, symbols[row:row + size]
        row += size


def _border_costs(block: pa.Table) -> pa.Table:
    """Cost matrices of the first and the last conversation of a block, which may go on in its neighbours."""
    parts = list(_conversations(block.sort_by("place")))
    parts = parts[:1] + parts[1:][-1:]
    # Column by column: the least costs to end in one state.
    ends = [tuple(0.0 if state == end else np.inf for state in range(4)) for end in range(4)]
    costs = [np.array([costs_before(symbols, end) for end in ends]).T.ravel() for _, _, symbols in parts]
    return pa.table({"conv_id": pa.array([part[0] for part in parts], block["conv_id"].type),
                     "block": pa.array([block["block"][0].as_py()] * len(parts), pa.int64()),
                     "costs": pa.array(costs, pa.list_(pa.float64()))})


def _ahead(parts: pa.Table) -> pa.Table:
    """For each part of a conversation that crosses blocks, the costs of all that follows it."""
    parts = parts.sort_by("block")
    ahead = [AT_END]
    for costs in parts["costs"].to_pylist()[:0:-1]:
        ahead.append(tuple((np.array(costs).reshape(4, 4) + ahead[-1]).min(axis=1).tolist()))
    last = np.arange(len(parts)) == len(parts) - 1
    return pa.table({"conv_id": parts["conv_id"], "block": parts["block"],
                     "ahead": pa.array(ahead[::-1], pa.list_(pa.float64())), "last": pa.array(last)})


def _exits(block: pa.Table, known: pa.Table) -> pa.Table:
    """State after a block's part of a conversation for each state before it."""
    symbols = {conversation: part for conversation, _, part in _conversations(block.sort_by("place"))}
    exits = [[cheapest_edits(symbols[conversation], state, tuple(ahead))[1] for state in range(4)]
             for conversation, ahead in zip(known["conv_id"].to_pylist(), known["ahead"].to_pylist())]
    return known.append_column("exits", pa.array(exits, pa.list_(pa.int64())))


def _entries(parts: pa.Table) -> pa.Table:
    """State in which each part of a conversation begins."""
    parts = parts.sort_by("block")
    states = [START]
    for exits in parts["exits"].to_pylist()[:-1]:
        states.append(exits[states[-1]])
    return parts.drop(["exits"]).append_column("state", pa.array(states, pa.int64()))


_EDITED = ["conv_id", "place", "turn", "role", "print", "fault", "repeats"]


def _edited(block: pa.Table, known: pa.Table) -> pa.Table:
    """A row for each edit of a block's messages, and for each message that it inserts."""
    block = block.sort_by("place")
    crossing = {row["conv_id"]: row for row in known.to_pylist()}
    rows, edits, steps, speakers = [], [], [], []
    for conversation, first, symbols in _conversations(block):
        at = crossing.get(conversation, {"ahead": AT_END, "state": START, "last": True})
        made, end = cheapest_edits(symbols, at["state"], tuple(at["ahead"]))
        if at["last"]:
            made += "I" * MISSING_AT_END[end]
        state, row = at["state"], first
        for step, edit in enumerate(made):
            if edit == "K":
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[symbols[row - first].lower()]
            elif edit != "D":
                state = _speaks(state)
            rows.append(min(row, first + len(symbols) - 1))
            edits.append(edit)
            steps.append(step)
            speakers.append(None if edit in "DK" else "user" if state == USER else "assistant")
            row += edit != "I"
    return block.select(_EDITED).take(pa.array(rows, pa.int64())).append_column(
        "step", pa.array(steps, pa.int64())).append_column("edit", pa.array(edits, pa.string())).append_column(
        "speaker", pa.array(speakers, pa.string()))


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """One row per message and inserted message, in the order of ``conv_id, place, step``.

    ``messages`` has ``conv_id, turn, role, text``; other columns are ignored. Messages follow each other by turn, null
    turns first, and by role within a turn. ``edit`` is K (kept), R (given to the other speaker), D (deleted) or I
    (inserted). ``role`` and ``text`` are those of the input, ``speaker`` and ``new_text`` those after the repair, null
    where the message is deleted. ``repeats`` counts equal rows besides this one, which are deleted with it.

    ``fault`` is ``blank`` (white space only), ``duplicate`` (role and text came before), ``truncated`` (no final
    ``.``, ``!`` or ``?``) or null. Null roles and texts read as one space. Rows without ``conv_id`` form one
    conversation. An empty table gives no rows.
    """
    prepare_workers(messages.sparkSession)
    space = F.lit(" ")
    messages = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role"), space).alias("role"),
        F.coalesce(F.col("text"), space).alias("text")).withColumn("print", F.unhex(F.sha2("text", 256)))
    ordered = _ordered_messages(messages)
    key = f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, block long"
    blocks = ordered.select("block", "place", "conv_id", "symbol").groupBy("block")
    borders = cut_lineage(blocks.applyInArrow(_border_costs, f"{key}, costs array<double>"))

    def by_conversation(parts: DataFrame, function: Callable[[pa.Table], pa.Table], columns: str) -> DataFrame:
        return cut_lineage(parts.groupBy("conv_id").applyInArrow(function, f"{key}, {columns}"))

    ahead = by_conversation(borders, _ahead, "ahead array<double>, last boolean").groupBy("block")
    exits = blocks.cogroup(ahead).applyInArrow(_exits, f"{key}, ahead array<double>, last boolean, exits array<long>")
    entries = by_conversation(exits, _entries, "ahead array<double>, last boolean, state long").groupBy("block")
    edits = ordered.groupBy("block").cogroup(entries).applyInArrow(
        _edited, f"{key.removesuffix(', block long')}, place long, turn long, role string, print binary, fault string, "
                 "repeats long, step long, edit string, speaker string")
    texts = messages.groupBy("conv_id", "turn", "role", "print").agg(F.first("text").alias("text"))
    same = [edits[name].eqNullSafe(texts[name]) for name in ("conv_id", "turn", "role", "print")]
    inserted = F.col("edit") == "I"
    return edits.join(texts, same[0] & same[1] & same[2] & same[3]).select(
        edits["conv_id"], "place", "step", "edit", *[F.when(~inserted, edits[name]).alias(name) for name in
                                                     ("turn", "role", "fault", "repeats")],
        F.when(~inserted, F.col("text")).alias("text"),
        F.when(F.col("edit") == "K", edits["role"]).otherwise(F.col("speaker")).alias("speaker"),
        F.when(inserted, "").when(F.col("edit") != "D", F.col("text")).alias("new_text"))


# ---------------------------------------------------------------------------------------------------- report

class _Report:
    """Counts and digest of one conversation, fed message by message; holds one letter for each edit."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.gaps = self.illegal = self.cost = 0
        self.turn = self.initial = None
        self.audit, self.text, self.begun = [], sha256(), False

    def add(self, edit: str, turn: int | None, role: str | None, fault: str | None, repeats: int | None,
            speaker: str | None, new_text: str | None) -> None:
        repeats = repeats or 0
        self.audit.append(edit + "D" * repeats)
        self.cost += COSTS[edit] + COSTS["D"] * repeats
        if edit != "I":
            if fault:
                self.faults[fault] += 1
                self.cost += UNFINISHED_COST * (fault == "truncated" and edit != "D")
            self.faults["blank" if fault == "blank" else "duplicate"] += repeats
            if turn is not None:
                self.gaps += 0 if self.turn is None else max(turn - self.turn - 1, 0)
                self.turn = turn
            self.illegal += repeats + (self.initial is not None and self.initial + role[:1] not in LEGAL_PAIRS)
            self.initial = role[:1]
        if edit != "D":
            self.text.update(f"{chr(10) * self.begun}{speaker}:{new_text}".encode())
            self.begun = True

    def row(self) -> dict:
        return {"gaps": self.gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


_REPORTED = ["edit", "turn", "role", "fault", "repeats", "speaker", "new_text"]


def _report(batches: Iterable[pa.RecordBatch], conversation_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", conversation_type), *[(name, pa.int64()) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
        ("repaired_sha256", pa.string())])
    current, report = None, None
    for batch in batches:
        done = []
        for conversation, *message in zip(*[batch[name].to_pylist() for name in ("conv_id", *_REPORTED)]):
            if report is None or conversation != current:
                if report:
                    done.append({"conv_id": current, **report.row()})
                current, report = conversation, _Report()
            report.add(*message)
        yield pa.RecordBatch.from_pylist(done, schema)
    if report:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, **report.row()}], schema)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired_conversations``: what was wrong, what the repair costs, and its digest.

    ``gaps`` counts turns missing between the first and the last one; ``illegal`` neighbours whose roles may not follow
    each other; ``audit`` has a letter for every edit; ``repaired_sha256`` is the hash of the repaired messages, as lines
    ``role:text``. A conversation is read in order as a stream, since its hash cannot be split; only its audit is held.
    """
    prepare_workers(repaired.sparkSession)
    kind = repaired.schema["conv_id"].dataType
    rows = repaired.select("conv_id", "place", "step", *_REPORTED).repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "step").select("conv_id", *_REPORTED)
    arrow_kind = rows.limit(0).toArrow().schema.field("conv_id").type
    return rows.mapInArrow(
        lambda batches: _report(batches, arrow_kind),
        f"conv_id {kind.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string")
