"""Repair of conversations so that their turns alternate as training needs it.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns are kept, get another role, or are deleted,
and empty turns are inserted, at the least total cost.  Of equally cheap repairs
the one whose audit (the letters of its edits in order) comes first is taken.

Turns are numbered over the sorted table and cut into blocks of a bounded size,
so a very long conversation is spread over many tasks:

1. each block gives the least cost from every role it may start after to every
   role it may end after; chaining these small tables from the end gives the
   cost that remains after each block;
2. within a block, a cost table over (turn, last role) leaves only the edits of
   cheapest repairs.  These edits are ranked by the audit letters that follow
   them, first one, then two, four, eight letters, each time by joining two known
   ranks and doubling the pointers to later edits.  The ranks pick the first
   edit and the pointers then list the whole path;
3. chaining the blocks from the front tells which of these paths is taken.

Defined cases: a null role or text counts as one blank; turns are taken in the
order of ``turn`` (nulls first), then role and text; repeated rows are
duplicates; a conversation whose turns are all deleted has no repaired turns;
extra columns are ignored; an empty table gives empty results.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from specimatch.operators.ordering import number_rows

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# What a repaired conversation holds so far: nothing, a system turn, or a last user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEVER = 1 << 60


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, no, fault): all turns in order, with each one's first fault or null."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                          F.coalesce("text", F.lit(" ")).alias("text"))
    rows = number_rows(filled.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text"), "no").withColumn(
        "said", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    first = rows.groupBy("said").agg(F.min("no").alias("first_no"), F.count("*").alias("times")).where("times > 1")
    bare = F.rtrim("text", F.lit(BLANKS))
    return rows.join(first, "said", "left").select(
        "conv_id", "turn", "role", "text", "no",
        F.when(bare == "", "blank").when(F.col("no") > F.col("first_no"), "duplicate")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


def edits_of(state: int, code: str) -> Iterator[tuple[str, int, int]]:
    """(letter and role, cost, next state) of what may happen to a turn.

    ``code`` is the role's initial and the fault: ``.`` none, ``t`` truncated, ``x`` to be deleted.
    """
    yield "D-", DELETE, state
    if code[1] != "x":
        extra = TRUNCATED * (code[1] == "t")
        if code[0] == NEXT[state] or state == NOTHING and code[0] == "s":
            yield f"K{code[0]}", KEEP + extra, AFTER[code[0]]
        yield f"R{NEXT[state]}", REROLE + extra, AFTER[NEXT[state]]


def with_inserts(cost: list[int]) -> list[int]:
    """Costs by state when turns may also be inserted first; two in a row are enough."""
    for _ in range(2):
        cost = [min(cost[s], INSERT + cost[AFTER[NEXT[s]]]) for s in STATES]
    return cost


AT_END = with_inserts([0, NEVER, NEVER, 0])


def cost_table(codes: list[str], end: list[int]) -> list[list[int]]:
    """The least cost from each (turn, state) to the end of a block, given the cost after it."""
    table = [end]
    for code in reversed(codes):
        table.append(with_inserts([min(cost + table[-1][to] for _, cost, to in edits_of(s, code)) for s in STATES]))
    return table[::-1]


def split_codes(codes: str) -> list[str]:
    return [codes[i:i + 2] for i in range(0, len(codes), 2)]


@functools.lru_cache(maxsize=100_000)
def crossing_costs(codes: str) -> list[int]:
    """The least cost through a block from each state to each state, as 16 numbers."""
    by_end = [cost_table(split_codes(codes), [0 if s == e else NEVER for s in STATES])[0] for e in STATES]
    return [min(by_end[e][s], NEVER) for s in STATES for e in STATES]


@functools.lru_cache(maxsize=100_000)
def least_paths(codes: str, end: tuple[int, ...], closed: bool) -> list[tuple[int, str]]:
    """(state after the block, edits by turn) of the least cheapest path from each state before it.

    A turn's edits are pairs of a letter and the role that results; turns are
    comma-separated.  ``closed`` tells that no block follows, so turns may also be inserted at the end.
    """
    turns = split_codes(codes)
    table = cost_table(turns, list(end))
    edits = [("", len(turns), NOTHING, (0, 0))]  # the first stands for the end of every path
    leaving: dict[tuple[int, int], list[int]] = {}
    for i, costs in enumerate(table):
        for s in STATES:
            here = [(*e, i + 1) for e in edits_of(s, turns[i])] if i < len(turns) else []
            if here or closed:
                here.append((f"I{NEXT[s]}", INSERT, AFTER[NEXT[s]], i))
            for what, cost, to, at in here:
                if costs[s] < NEVER and cost + table[at][to] == costs[s]:
                    leaving.setdefault((i, s), []).append(len(edits))
                    edits.append((what, i, to, (at, to)))
    rank = np.array([ord(what[0]) if what else 0 for what, *_ in edits])
    ahead = np.array([min(leaving.get(head, [0]), key=rank.__getitem__) for *_, head in edits])
    ahead[0] = 0
    pointers, length = [ahead], 1
    while pointers[-1].any():
        rank = np.unique(rank * (len(edits) + 128) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
        length *= 2
    found = []
    for s in STATES:
        path = np.array([min(leaving.get((0, s), [0]), key=rank.__getitem__)])
        for jump in pointers:
            path = np.concatenate([path, jump[path]])
        by_turn, state = [""] * len(turns), s
        for what, i, state_after, _ in (edits[e] for e in path.tolist() if e):
            by_turn[min(i, len(turns) - 1)] += what
            state = state_after
        found.append((state, ",".join(by_turn)))
    return found


@F.pandas_udf(ArrayType(LongType()))
def _crossing(codes: pd.Series) -> pd.Series:
    return codes.map(crossing_costs)


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _costs_after(crossings: pd.Series) -> pd.Series:
    """For a conversation's blocks in order, the cost that remains after each."""

    def chain(blocks: np.ndarray) -> list[list[int]]:
        after = [AT_END]
        for block in blocks[:0:-1]:
            after.append([min(NEVER, *(int(block[4 * s + e]) + after[-1][e] for e in STATES)) for s in STATES])
        return after[::-1]

    return crossings.map(chain)


@F.pandas_udf(ArrayType(StructType().add("state", IntegerType()).add("edits", StringType())))
def _least_paths(codes: pd.Series, after: pd.Series, closed: pd.Series) -> pd.Series:
    return pd.Series([[{"state": s, "edits": e} for s, e in least_paths(c, tuple(int(x) for x in a), bool(last))]
                      for c, a, last in zip(codes, after, closed)])


@F.pandas_udf(ArrayType(IntegerType()))
def _states_before(ends: pd.Series) -> pd.Series:
    """For a conversation's blocks in order, the state before each, from the state after each by the state before."""

    def chain(blocks: np.ndarray) -> list[int]:
        states = [NOTHING]
        for block in blocks[:-1]:
            states.append(int(block[states[-1]]))
        return states

    return ends.map(chain)


def _in_order(by: str, what: str) -> Column:
    """The values of a group as an array in the order of another column."""
    return F.transform(F.array_sort(F.collect_list(F.struct(by, what))), lambda x: x[what])


def repair_turns(turns: DataFrame, block_rows: int = 1000) -> DataFrame:
    """The rows of ``numbered_turns`` with ``edits``: what the cheapest repair does at each turn.

    Edits are pairs of characters: K (keep), R (other role), D (delete) or I (insert a turn), and the
    initial of the role that results.  Inserted turns stand before the turn's own edit, or after the last turn.
    """
    rows = numbered_turns(turns).checkpoint()
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    fault = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(".")
    # Blocks follow the numbers of the whole table, so that each is bounded and known by its first number.
    blocks = rows.withColumn("code", F.concat(initial, fault)).groupBy(
        "conv_id", F.floor(F.col("no") / block_rows).alias("block")).agg(
        F.min("no").alias("first_no"), F.array_join(_in_order("no", "code"), "").alias("codes"))
    blocks = blocks.withColumn("crossing", _crossing("codes")).checkpoint()
    after = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("first_no")).alias("starts"),
                                          _in_order("first_no", "crossing").alias("crossings")).select(
        "starts", _costs_after("crossings").alias("after")).select(
        F.explode(F.arrays_zip("starts", "after")).alias("b"), F.array_max("starts").alias("last")).select(
        F.col("b.starts").alias("first_no"), "b.after", (F.col("b.starts") == F.col("last")).alias("closed"))
    paths = blocks.join(after, "first_no").select(
        "conv_id", "first_no", _least_paths("codes", "after", "closed").alias("paths")).withColumn(
        "ends", F.transform("paths", lambda p: p["state"])).checkpoint()
    before = paths.groupBy("conv_id").agg(F.array_sort(F.collect_list("first_no")).alias("starts"),
                                          _in_order("first_no", "ends").alias("ends")).select(
        F.explode(F.arrays_zip("starts", _states_before("ends").alias("state"))).alias("b")).select(
        F.col("b.starts").alias("first_no"), "b.state")
    edits = paths.join(before, "first_no").select(
        "first_no", F.posexplode(F.split(F.col("paths")[F.col("state")]["edits"], ","))).select(
        (F.col("first_no") + F.col("pos")).alias("no"), F.col("col").alias("edits"))
    return rows.join(edits, "no")


def repaired_turns(edited: DataFrame) -> DataFrame:
    """(conv_id, no, place, role, text): the turns after repair, in the order of no and place."""
    steps = F.regexp_extract_all("edits", F.lit("[KRI]."), F.lit(0))
    role = F.when(F.col("step").startswith("K"), F.col("role")).when(F.col("step").endswith("u"), "user").otherwise("assistant")
    return edited.select("conv_id", "no", "role", "text", F.posexplode(steps).alias("place", "step")).select(
        "conv_id", "no", "place", role.alias("role"),
        F.when(F.col("step").startswith("I"), "").otherwise(F.col("text")).alias("text"))


def conversation_faults(edited: DataFrame) -> DataFrame:
    """Per conversation: gaps between turns, faulty turns by kind, wrong neighbours, and the repair's cost and audit."""
    before = edited.select((F.col("no") + 1).alias("no"), F.col("conv_id").alias("conv_before"),
                           F.left("role", F.lit(1)).alias("initial_before"))
    pair = F.concat("initial_before", F.left("role", F.lit(1)))
    letters = F.regexp_replace("edits", "(.).", "$1")
    cost = (DELETE * F.regexp_count("edits", F.lit("D")) + REROLE * F.regexp_count("edits", F.lit("R"))
            + INSERT * F.regexp_count("edits", F.lit("I"))
            + F.when((F.col("fault") == "truncated") & ~F.col("edits").contains("D"), TRUNCATED).otherwise(0))
    rows = edited.join(before, "no", "left").withColumns({"letters": letters, "cost": cost, "wrong": (
        F.col("conv_id").eqNullSafe(F.col("conv_before")) & F.col("initial_before").isNotNull() & ~pair.isin("su", "ua", "au"))})
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("wrong").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(_in_order("no", "letters"), "").alias("audit"))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, read in order and never held as a whole."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv"], batch["line"]):
                if state is None or conv != conv_id:
                    if state:
                        done.append((conv_id, state.hexdigest()))
                    conv_id, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode("utf-8"))
            yield pd.DataFrame(done, columns=["conv", "sha256"])
        if state:
            yield pd.DataFrame([(conv_id, state.hexdigest())], columns=["conv", "sha256"])

    kind = repaired.schema["conv_id"].dataType
    lines = repaired.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "no", "place",
                            F.concat("role", F.lit(":"), "text").alias("line"))
    hashed = lines.repartition("conv").sortWithinPartitions("conv", "no", "place").mapInPandas(
        digest, "conv string, sha256 string")
    return hashed.select(F.nullif("conv", F.lit("")).cast(kind).alias("conv_id"), "sha256")


def repair_report(turns: DataFrame, block_rows: int = 1000) -> DataFrame:
    """``conversation_faults`` of every conversation and the SHA-256 of its repaired lines."""
    edited = repair_turns(turns, block_rows).checkpoint()
    hashes = conversation_hashes(repaired_turns(edited)).withColumnRenamed("conv_id", "hashed")
    return conversation_faults(edited).join(hashes, F.col("conv_id").eqNullSafe(F.col("hashed")), "left").drop(
        "hashed").withColumnRenamed("sha256", "repaired_sha256").fillna(
        {"repaired_sha256": hashlib.sha256().hexdigest()})
