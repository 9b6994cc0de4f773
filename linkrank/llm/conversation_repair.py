"""Repair the turn structure of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Each row may be kept, given another role or deleted, and turns without
text may be inserted.  Of the cheapest ways the one is taken whose edits, written as their
initials (D, I, K, R), come first in ASCII order.

The search is a divide and conquer in linear space.  Only four states matter between two
rows: nothing yet, or a system, user or assistant turn last.  Costs for the four states run
forward from the start and backward from the end, meet in the middle, and the crossing
with the least cost, then the first edits, splits the conversation into two halves.

Long conversations are cut into blocks of rows.  A block is first summed up by its costs
from state to state; the same search over these sums finds the states at the blocks'
borders, and each block is then solved by itself.

Defined results: a null role or text counts as one space.  Null turns come first; rows of
one turn are ordered by role and text.  Rows without conv_id form one conversation.  Columns
other than conv_id, turn, role and text are ignored.  A conversation without rows has no
result row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.corpus import materialise, release

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLOCK_ROWS = 4096
NEVER = 1 << 60

#: Between two rows: nothing yet, or the role of the last turn.
STATES = ["", "system", "user", "assistant"]
#: Which state a turn that is inserted or given a new role leads to.
FOLLOWS = [2, 2, 3, 2]


@dataclass(frozen=True)
class Step:
    """Cost of getting from each state to each other over one row or more.

    ``order[s]`` ranks the ways that begin in state ``s`` by their edits; ``edits`` holds them for single rows.
    """

    cost: list[list[int]]
    order: list[list[int]]
    edits: list[list[str]] | None = None


def _ordered(cost: list[list[int]], edits: list[list[str]]) -> Step:
    return Step(cost, [[sorted(row).index(way) for way in row] for row in edits], edits)


def _row_step(initial: str, must_go: bool, truncated: bool) -> Step:
    """All ways over one row, each with the turns inserted before it."""
    best = [[(NEVER, "~")] * 4 for _ in STATES]
    for start in range(4):
        state = start
        for inserted in range(3):
            ways = [(DELETE, "D", state)]
            if not must_go:
                extra = TRUNCATED * truncated
                ways.append((REROLE + extra, "R", FOLLOWS[state]))
                if initial == STATES[FOLLOWS[state]][0] or (initial == "s" and state == 0):
                    ways.append((KEEP + extra, "K", 1 if initial == "s" else FOLLOWS[state]))
            for cost, letter, end in ways:
                best[start][end] = min(best[start][end], (inserted * INSERT + cost, "I" * inserted + letter))
            state = FOLLOWS[state]
    return _ordered([[cost for cost, _ in row] for row in best], [[edits for _, edits in row] for row in best])


#: One step for each kind of row: the role's initial, in upper case if the text is cut off; "-" if the row must go.
ROW_STEPS = {"-": _row_step("", True, False)}
for _initial in "suao":
    ROW_STEPS[_initial] = _row_step(_initial, False, False)
    ROW_STEPS[_initial.upper()] = _row_step(_initial, False, True)

#: After the last row a pair that was begun is completed; all ends count as the assistant state.
ENDING = ["", "II", "I", ""]
END = _ordered([[NEVER] * 3 + [INSERT * len(e)] for e in ENDING], [["~"] * 3 + [e] for e in ENDING])


def forward(steps: Sequence[Step], start: int) -> tuple[list[int], list[int]]:
    """Least cost from a state to each state over all steps, and the order of the edits that lead there.

    Edits end with a row's own letter, so none is the beginning of another, and what
    follows cannot change their order.
    """
    costs, ranks = [NEVER] * 4, [0, 1, 2, 3]
    costs[start] = 0
    for step in steps:
        best = [min((costs[s] + step.cost[s][end], ranks[s], s) for s in range(4)) for end in range(4)]
        places = [(rank, step.order[s][end], end) for end, (_, rank, s) in enumerate(best)]
        costs = [min(cost, NEVER) for cost, _, _ in best]
        for rank, (_, _, end) in enumerate(sorted(places)):
            ranks[end] = rank
    return costs, ranks


def backward(steps: Sequence[Step], end: int) -> list[int]:
    """Least cost from each state to a state over all steps."""
    costs = [NEVER] * 4
    costs[end] = 0
    for step in reversed(steps):
        costs = [min(NEVER, min(step.cost[s][t] + costs[t] for t in range(4))) for s in range(4)]
    return costs


def states_after(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``, the first by its edits."""
    if len(steps) <= 1:
        return [end] * len(steps)
    middle = len(steps) // 2
    costs, ranks = forward(steps[:middle], start)
    rest = backward(steps[middle:], end)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    return states_after(steps[:middle], start, crossing) + states_after(steps[middle:], crossing, end)


def _sum_up(kinds: str) -> Step:
    rows = [ROW_STEPS[kind] for kind in kinds]
    return Step(*map(list, zip(*(forward(rows, start) for start in range(4)))))


def _ordered_rows(rows: DataFrame) -> DataFrame:
    """The rows numbered in the order of their conversations, spread evenly even if one is very long."""
    rows = rows.select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumn("copy", F.monotonically_increasing_id())
    return materialise(rows.orderBy("conv_id", "turn", "role", "text", "copy").drop("copy").withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _faults(rows: DataFrame) -> DataFrame:
    """conv_id, turn, place, the role's initial and the first fault of every row."""
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    content = F.sha2(F.concat_ws("\x00", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text"), 256)
    rows = rows.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), content.alias("content"))
    repeated = rows.groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = (F.col("place") > F.col("first")) & ~F.col("fault").eqNullSafe("blank")
    return rows.join(repeated, "content", "left").withColumn("fault", F.when(later, "duplicate").otherwise(F.col("fault"))).drop("content", "first")


def _blocks(faults: DataFrame, block_rows: int) -> DataFrame:
    """Runs of at most ``block_rows`` rows of a conversation, each row as one letter of ``kinds``."""
    kind = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    row = F.struct("place", kind.alias("kind"), initial.alias("initial"))
    grouped = faults.groupBy("conv_id", F.expr(f"place div {block_rows}").alias("block")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    return grouped.select(
        "conv_id",
        F.col("rows")[0]["place"].alias("first"),
        F.array_join("rows.kind", "").alias("kinds"),
        F.array_join("rows.initial", "").alias("initials"),
    )


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [_sum_up(kinds) for kinds in batch.column(2).to_pylist()]
        numbers = pa.array([[x for part in (s.cost, s.order) for row in part for x in row] for s in sums], pa.list_(pa.int64()))
        initials = batch.column(3).to_pylist()
        illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(text, text[1:])) for text in initials]
        edges = [pa.array([text[0] + text[-1] for text in initials], pa.string()), pa.array(illegal, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), numbers, *edges], names=["conv_id", "first", "sums", "edges", "illegal"])


def _bordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation its cost, its illegal neighbours and the states before and after its blocks."""
    for batch in batches:
        costs, illegals, states = [], [], []
        for blocks in batch.column(1).to_pylist():
            split = [[block["sums"][k : k + 4] for k in range(0, 32, 4)] for block in blocks]
            steps = [*(Step(rows[:4], rows[4:]) for rows in split), END]
            after = states_after(steps, 0, 3)
            costs.append(forward(steps, 0)[0][3])
            borders = [a["edges"][1] + b["edges"][0] for a, b in zip(blocks, blocks[1:])]
            illegals.append(sum(b["illegal"] for b in blocks) + sum(pair not in ("su", "ua", "au") for pair in borders))
            states.append([{"first": b["first"], "start": s, "end": e, "last": b is blocks[-1]} for b, s, e in zip(blocks, [0, *after], after)])
        kind = pa.list_(pa.struct([("first", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())]))
        columns = [batch.column(0), pa.array(costs, pa.int64()), pa.array(illegals, pa.int64()), pa.array(states, kind)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "cost", "illegal", "blocks"])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block, row by row, and the role that every turn ends up with."""
    for batch in batches:
        edits, roles = [], []
        for kinds, start, end, last in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4, 5))):
            steps, state = [ROW_STEPS[kind] for kind in kinds], start
            edits.append([])
            for step, after in zip(steps, states_after(steps, start, end)):
                edits[-1].append(step.edits[state][after])
                state = after
            if last:
                edits[-1].append(ENDING[state])
            state = start
            roles.append([])
            for kind, way in zip([*kinds, ""], edits[-1]):
                turns = []
                for letter in way:
                    if letter == "D":
                        turns.append("")
                        continue
                    state = 1 if letter == "K" and kind in "sS" else FOLLOWS[state]
                    turns.append(STATES[state])
                roles[-1].append(turns)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(edits, pa.list_(pa.string())), pa.array(roles, pa.list_(pa.list_(pa.string())))],
            names=["conv_id", "first", "edits", "roles"],
        )


@dataclass
class Repair:
    """``turns``: conv_id, place, part, edit, role, text of every repaired turn, in the order of place and part.

    ``reports``: for every conversation conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.
    """

    turns: DataFrame
    reports: DataFrame


def repair_conversations(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> Repair:
    """Repair every conversation of (conv_id, turn, role, text)."""
    key = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    ordered = _ordered_rows(rows)
    faults = materialise(_faults(ordered), "turn-faults")
    blocks = materialise(_blocks(faults, block_rows), "turn-blocks")
    sums = blocks.mapInArrow(_summed_up, f"{key}, first long, sums array<long>, edges string, illegal long")
    listed = sums.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "sums", "edges", "illegal"))).alias("blocks"))
    kinds = "array<struct<first long, start int, end int, last boolean>>"
    borders = materialise(listed.mapInArrow(_bordered, f"{key}, cost long, illegal long, blocks {kinds}"), "block-borders")
    dealt = blocks.join(borders.select(F.inline("blocks")), "first").select("conv_id", "first", "kinds", "start", "end", "last")
    solved = materialise(dealt.mapInArrow(_solved, f"{key}, first long, edits array<string>, roles array<array<string>>"), "edits")

    # Rows of a block have neighbouring places; turns inserted at the end follow the last row.
    ways = solved.select("conv_id", "first", F.posexplode(F.arrays_zip("edits", "roles")).alias("k", "way"))
    letters = ways.select("conv_id", (F.col("first") + F.col("k")).alias("place"), "way.edits", F.posexplode("way.roles").alias("part", "new_role"))
    letters = letters.withColumn("edit", F.expr("substring(edits, part + 1, 1)")).where("edit <> 'D'").drop("edits")
    texts = ordered.select("place", "role", "text")
    old = letters.where("edit <> 'I'").join(texts, "place").select(
        "conv_id", "place", "part", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text"
    )
    new = letters.where("edit = 'I'").select("conv_id", "place", "part", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))

    turns = faults.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"), *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")))
    written = F.struct("first", F.array_join("edits", "").alias("edits"))
    audits = solved.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list(written))["edits"], "").alias("audit"))
    reports = counts.toDF("id", *counts.columns[1:]).join(borders.select("conv_id", "cost", "illegal"), F.col("id").eqNullSafe(F.col("conv_id")))
    reports = reports.drop("conv_id").join(audits, F.col("id").eqNullSafe(F.col("conv_id")))
    reports = materialise(reports.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), "repair-reports")
    turns = materialise(old.union(new), "repaired-turns")
    release(ordered, faults, blocks, borders, solved)
    return Repair(turns, reports)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its turns as ``role:text`` lines, hashed while they stream past in order."""
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        names = ["conv_id", "repaired_sha256"]
        kind = None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for own, role, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if digest is None or own != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], kind), pa.array([y for _, y in done])], names=names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=names)

    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return dealt.select("conv_id", "role", "text").mapInArrow(run, f"{key}, repaired_sha256 string")
