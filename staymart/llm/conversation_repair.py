"""Repair of conversations whose turns are lost, repeated, blank or mislabelled.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation. Each turn can be kept (K), given the other
role (R) or deleted (D), and an empty turn can be inserted (I). The cheapest
edits are sought; of several, those whose letters come first in the alphabet.

Only four states matter on the way: nothing yet, after the system turn, after a
user turn, after an assistant turn. Cost vectors over them run forward from the
start and backward from the end and meet in the middle of the conversation. That
fixes the state there, and both halves are solved in the same way, so no table
over all turns is ever held. Long conversations are cut into segments; a segment
is to its conversation what a turn is to its segment, and the same search finds
the states at its borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm.common import arrow_schema, saved

EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
# What follows a turn of the role that is due: a user turn, after it an assistant's.
DUE = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Turn numbers and rows that one segment spans at most.
SEGMENT_TURNS = 256

SPACE = r"\x20\x09-\x0D"
SEGMENTS = ("segment long, conv_id long, part long, seq int, codes string, roles array<string>, texts array<string>, "
            "turns array<long>, table array<int>")
BORDERS = "segment long, first int, last int, closes boolean"
REPAIRED = ("conv_id long, part long, seq int, turns array<long>, initials string, faults string, cost long, edits string, "
            "repaired array<struct<role:string,text:string>>")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def steps_of(initial: str, fault: str) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn, the best (cost, edits) to each state after it."""
    table = []
    for before in STATES:
        best: dict[int, tuple[int, str]] = {}
        state, inserted = before, ""
        for _ in range(3):  # more insertions would come back to a state already seen
            options = [(DELETE, "D", state)]
            if fault not in "bd":
                worse = TRUNCATED * (fault == "t")
                options.append((RELABEL + worse, "R", DUE[state]))
                if initial == "s" and state == EMPTY:
                    options.append((worse, "K", SYSTEM))
                if initial == NAMES[DUE[state]][0]:
                    options.append((worse, "K", DUE[state]))
            for cost, letter, after in options:
                way = (cost + INSERT * len(inserted), inserted + letter)
                best[after] = min(best.get(after, way), way)
            state, inserted = DUE[state], inserted + "I"
        table.append(best)
    return table


STEPS = {i + f: steps_of(i, f) for i in "sua-" for f in "bdt-"}
# After the last turn: insertions that complete the conversation.
CLOSING = [{EMPTY: (INSERT * n, "I" * n)} for n in (0, 2, 1, 0)]


def forward(steps: list, lo: int, hi: int, start: int) -> dict[int, tuple[int, int]]:
    """(cost, rank of the edits) of the best way from ``start`` to each state behind ``steps[lo:hi]``."""
    ways = {start: (0, 0)}
    for table in steps[lo:hi]:
        best: dict[int, tuple] = {}
        for before, (cost, rank) in ways.items():
            for after, (more, edits) in table[before].items():
                way = (cost + more, rank, edits)
                if after not in best or way < best[after]:
                    best[after] = way
        # no way's edits begin with those of another, as each ends with the edit of the same turn
        order = {way: k for k, way in enumerate(sorted(way[1:] for way in best.values()))}
        ways = {after: (way[0], order[way[1:]]) for after, way in best.items()}
    return ways


def backward(steps: list, lo: int, hi: int, end: int) -> dict[int, int]:
    """The least cost from each state before ``steps[lo:hi]`` to ``end``."""
    costs = {end: 0}
    for table in reversed(steps[lo:hi]):
        ways = {before: [more + costs[after] for after, (more, _) in table[before].items() if after in costs] for before in STATES}
        costs = {before: min(options) for before, options in ways.items() if options}
    return costs


def states_between(steps: list, start: int, end: int) -> list[int]:
    """The state behind each step on the best way from ``start`` to ``end``."""
    states = [end] * len(steps)
    open_parts = [(0, len(steps), start, end)]
    while open_parts:
        lo, hi, first, last = open_parts.pop()
        if hi - lo < 2:
            continue
        middle = (lo + hi) // 2
        ahead, behind = forward(steps, lo, middle, first), backward(steps, middle, hi, last)
        crossing = min(ahead.keys() & behind, key=lambda state: (ahead[state][0] + behind[state], ahead[state][1]))
        states[middle - 1] = crossing
        open_parts += [(lo, middle, first, crossing), (middle, hi, crossing, last)]
    return states


@lru_cache(100_000)
def edits_between(codes: str, start: int, end: int) -> tuple[int, tuple[str, ...]]:
    """Cost and edits of each turn; ``codes`` has two characters for each, initial and fault."""
    steps = [STEPS[codes[i:i + 2]] for i in range(0, len(codes), 2)]
    states = [start, *states_between(steps, start, end)]
    ways = [step[before][after] for step, before, after in zip(steps, states, states[1:])]
    return sum(cost for cost, _ in ways), tuple(edits for _, edits in ways)


@lru_cache(100_000)
def segment_table(codes: str) -> tuple[int, ...]:
    """Cost and rank of the best way from each state to each other one; cost -1 where there is none."""
    steps = [STEPS[codes[i:i + 2]] for i in range(0, len(codes), 2)]
    ways = [forward(steps, 0, len(steps), before) for before in STATES]
    return tuple(value for before in STATES for after in STATES for value in ways[before].get(after, (-1, 0)))


def fault_of(text: Column, seen: Column) -> Column:
    """The first fault of a turn: (b)lank, (d)uplicate, (t)runcated or none (-)."""
    return (F.when(~text.rlike(f"[^{SPACE}]"), "b").when(seen > 1, "d")
            .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise("-"))


def segments_of(turns: DataFrame) -> DataFrame:
    """Rows in order, cut into segments, each with its table of ways through it."""
    turn = F.col("turn").cast("long")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"), F.floor(turn / SEGMENT_TURNS).alias("part"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    initial = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("-")
    coded = rows.withColumn("code", F.concat(initial, fault_of(F.col("text"), seen)))
    ordered = coded.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")

    schema = arrow_schema(SEGMENTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, key, seq, held = TaskContext.get().partitionId() << 32, None, 0, []

        def closed() -> pa.RecordBatch:
            codes = "".join(row["code"] for row in held)
            row = [number, *key, seq, codes, *([row[name] for row in held] for name in ("role", "text", "turn")), segment_table(codes)]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                here = (row["conv_id"], row["part"])
                if held and (here != key or len(held) == SEGMENT_TURNS):
                    yield closed()
                    number, seq, held = number + 1, seq + 1 if here == key else 0, []
                key = here
                held.append(row)
        if held:
            yield closed()

    return ordered.mapInArrow(cut, SEGMENTS)


def borders_of(segments: DataFrame) -> DataFrame:
    """The states before and behind each segment on its conversation's best way."""
    # a conversation has one small entry for each of its segments here
    listed = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "seq", "segment", "table"))).alias("segments"))
    schema = arrow_schema(BORDERS)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            for segments in batch["segments"].to_pylist():
                steps = [[{after: (x["table"][8 * before + 2 * after], x["table"][8 * before + 2 * after + 1]) for after in STATES
                           if x["table"][8 * before + 2 * after] >= 0} for before in STATES] for x in segments]
                behind = states_between([*steps, CLOSING], EMPTY, EMPTY)[:-1]
                for column, values in zip(out, ([x["segment"] for x in segments], [EMPTY, *behind[:-1]], behind,
                                                [False] * (len(segments) - 1) + [True])):
                    column += values
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(out, schema)], schema=schema)

    return listed.select("segments").mapInArrow(solve, BORDERS)


def repair(turns: DataFrame) -> DataFrame:
    """Repair all conversations at the least cost; one row per segment of up to 256 turns.

    Turns are taken by number, those without one first, then by role and text. A
    null role or text counts as one space; rows without conv_id form one
    conversation. Blank and repeated turns must go. ``repaired`` holds the new
    turns, ``edits`` a letter for every edit; segments lie in the order of part
    and seq. An empty table gives no rows.
    """
    segments = saved(segments_of(turns), "conversation-segments")
    schema = arrow_schema(REPAIRED)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                cost, edits = edits_between(row["codes"], row["first"], row["last"])
                end_cost, end = CLOSING[row["last"]][EMPTY] if row["closes"] else (0, "")
                state, repaired = row["first"], []
                for way, role, text in zip([*edits, end], [*row["roles"], ""], [*row["texts"], ""]):
                    for letter in way:
                        if letter == "D":
                            continue
                        state = SYSTEM if letter == "K" and role[0] == "s" else DUE[state]
                        repaired.append({"role": role if letter == "K" else NAMES[state], "text": "" if letter == "I" else text})
                out.append({"conv_id": row["conv_id"], "part": row["part"], "seq": row["seq"], "turns": row["turns"],
                            "initials": row["codes"][::2], "faults": row["codes"][1::2], "cost": cost + end_cost,
                            "edits": "".join(edits) + end, "repaired": repaired})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return segments.drop("table").join(borders_of(segments), "segment").select(
        "conv_id", "part", "seq", "turns", "codes", "roles", "texts", "first", "last", "closes").mapInArrow(edit, REPAIRED)


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of all edits, and a
    checksum of the repaired turns.

    Gaps are turn numbers missing between the least and the greatest one. Segments
    pass through one after another, so that no conversation is held as a whole.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "seq")
    schema = arrow_schema(REPORT)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def row() -> pa.RecordBatch:
            gaps = now["high"] - now["low"] + 1 - now["distinct"] if now["distinct"] else 0
            values = [now["conv_id"], gaps, *(now[fault] for fault in "bdt"), now["illegal"], now["cost"], "".join(now["edits"]),
                      now["digest"].hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(values, schema)], schema=schema)

        for batch in batches:
            for part in batch.to_pylist():
                if now is None or now["conv_id"] != part["conv_id"]:
                    if now is not None:
                        yield row()
                    now = {"conv_id": part["conv_id"], "low": None, "high": None, "distinct": 0, "b": 0, "d": 0, "t": 0, "illegal": 0,
                           "cost": 0, "edits": [], "digest": hashlib.sha256(), "initial": "", "between": b""}
                numbers = sorted({turn for turn in part["turns"] if turn is not None} - {now["high"]})
                if numbers:
                    now["low"] = numbers[0] if now["low"] is None else now["low"]
                    now["high"] = numbers[-1]
                    now["distinct"] += len(numbers)
                initials = now["initial"] + part["initials"]
                now["illegal"] += sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
                now["initial"] = initials[-1]
                for fault in "bdt":
                    now[fault] += part["faults"].count(fault)
                now["cost"] += part["cost"]
                now["edits"].append(part["edits"])
                for turn in part["repaired"]:
                    now["digest"].update(now["between"] + f"{turn['role']}:{turn['text']}".encode())
                    now["between"] = b"\n"
        if now is not None:
            yield row()

    return ordered.mapInArrow(add_up, REPORT)
