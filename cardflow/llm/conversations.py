"""Repairing the structure of conversations with the fewest edits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.llm.common import written

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Turns whose edits a task finds at a time: 2**BLOCK_BITS at most.
BLOCK_BITS = 16
# What a conversation has so far: nothing, a system turn, or a user or assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3

# A step leads from state to state at a cost. ranks[s][t] orders the steps'
# edits by what they are written as, among all that start from s.
Step = tuple[Sequence[Sequence[float]], Sequence[Sequence[int]]]
NEVER = float("inf")


def _inserted(state: int) -> list[tuple[int, int, str]]:
    """The states that up to two inserted turns lead to, with their cost and edits (small letter: assistant)."""
    first = ASSISTANT if state == USER else USER
    second = USER if first == ASSISTANT else ASSISTANT
    letter = {USER: "I", ASSISTANT: "i"}
    return [(state, 0, ""), (first, INSERT, letter[first]), (second, 2 * INSERT, letter[first] + letter[second])]


@lru_cache(maxsize=None)
def edits_of(kind: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits that take a turn in, from state to state; of equally cheap ones the least as text.

    ``kind`` is the role's initial, a capital for a truncated text, or "-" for
    a turn that has to go. "." stands for the end of the conversation.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        found = best.get((start, end))
        if found is None or (cost, edits.upper()) < (found[0], found[1].upper()):
            best[start, end] = cost, edits

    for start in STATES:
        for state, cost, edits in _inserted(start):
            if kind == ".":
                if state in (NOTHING, ASSISTANT):
                    offer(start, state, cost, edits)
                continue
            offer(start, state, cost + DELETE, edits + "D")
            if kind == "-":
                continue
            cost += TRUNCATED * kind.isupper()
            wanted = ASSISTANT if state == USER else USER
            offer(start, wanted, cost + REROLE, edits + ("r" if wanted == ASSISTANT else "R"))
            if kind.lower() == {USER: "u", ASSISTANT: "a"}[wanted]:
                offer(start, wanted, cost, edits + "K")
            if kind.lower() == "s" and state == NOTHING:
                offer(start, SYSTEM, cost, edits + "K")
    return best


@lru_cache(maxsize=None)
def step_of(kind: str) -> Step:
    """The costs and ranks of a turn's edits."""
    edits = edits_of(kind)
    costs = [[edits.get((s, t), (NEVER,))[0] for t in STATES] for s in STATES]
    written_as = [[edits[s, t][1].upper() if (s, t) in edits else "~" for t in STATES] for s in STATES]
    return costs, [[sorted(row).index(e) for e in row] for row in written_as]


def forward(steps: Sequence[Step], start: int) -> tuple[list[float], list[int]]:
    """The least cost to reach each state, and the order of the edits that do so.

    Edits that lead to different states differ before either ends, so what
    follows can't change their order, and the order stands for the edits.
    """
    cost, rank = [NEVER] * 4, [0] * 4
    cost[start] = 0
    for costs, ranks in steps:
        best = [min((cost[s] + costs[s][t], rank[s], ranks[s][t]) for s in STATES) for t in STATES]
        order = sorted((r, own, t) for t, (c, r, own) in enumerate(best))
        cost = [b[0] for b in best]
        for place, (_, _, t) in enumerate(order):
            rank[t] = place
    return cost, rank


def backward(steps: Sequence[Step], end: int) -> list[float]:
    """The least cost to get from each state to ``end``."""
    cost = [NEVER] * 4
    cost[end] = 0
    for costs, _ in reversed(steps):
        cost = [min(c + r for c, r in zip(row, cost)) for row in costs]
    return cost


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state before each step and after the last, on the cheapest way whose edits are least as text.

    Costs from both ends meet in the middle; the best state there splits the
    conversation into two smaller ones. Memory stays linear in its length.
    """
    states, todo = [start] * len(steps) + [end], [(0, len(steps))]
    while todo:
        low, high = todo.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        reach, rank = forward(steps[low:middle], states[low])
        rest = backward(steps[middle:high], states[high])
        states[middle] = min(STATES, key=lambda s: (reach[s] + rest[s], rank[s]))
        todo += [(low, middle), (middle, high)]
    return states


@lru_cache(maxsize=1 << 12)
def block_step(kinds: str) -> Step:
    """Many turns as one step."""
    ways = [forward([step_of(k) for k in kinds], s) for s in STATES]
    return [w[0] for w in ways], [w[1] for w in ways]


@lru_cache(maxsize=1 << 12)
def block_edits(kinds: str, start: int, end: int) -> list[str]:
    """The edits of each turn of a block."""
    states = crossings([step_of(k) for k in kinds], start, end)
    return [edits_of(k)[s, t][1] for k, s, t in zip(kinds, states, states[1:])]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _block_steps(kinds: pd.Series) -> pd.Series:
    """A block's costs, row by row, and then its ranks."""
    return kinds.map(lambda k: [float(x) for table in block_step(k) for row in table for x in row])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _block_states(steps: pd.Series) -> pd.Series:
    """The state before each block of a conversation, behind the last, and at the end of the conversation."""

    def states(blocks: Sequence[Sequence[float]]) -> list[int]:
        rows = [[list(b[i : i + 4]) for i in range(0, 32, 4)] for b in blocks]
        steps = [*((r[:4], r[4:]) for r in rows), step_of(".")]
        cost, rank = forward(steps, NOTHING)
        return crossings(steps, NOTHING, min((NOTHING, ASSISTANT), key=lambda s: (cost[s], rank[s])))

    return steps.map(states)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _block_edits(kinds: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    """The edits of each turn of a block; ``last`` is the state at the end of the conversation, or -1 if the block isn't its last."""

    def edits(kinds: str, start: int, end: int, last: int) -> list[str]:
        found = list(block_edits(kinds, start, end))
        if last >= 0:
            found[-1] += edits_of(".")[end, last][1]
        return found

    return pd.Series(list(map(edits, kinds, start, end, last)))


def _fault(text: Column, is_first: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(last == "", "blank").when(~is_first, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that turn every conversation into a well-formed one.

    A conversation is well-formed if it is empty, or an optional system turn
    and then user and assistant turns in alternation, an assistant turn last.
    A turn's role counts by its first letter. Its fault is the first that
    holds: ``blank`` text; ``duplicate`` of an earlier turn's role and text;
    ``truncated``, not ending in ``.``, ``!`` or ``?``. Edits keep a turn
    (K, free), make it a user or assistant turn (R, 3), delete it (D, 4) or
    insert an empty user or assistant turn (I, 3). Blank and duplicate turns
    have to be deleted; a truncated one that stays costs 3. Of equally cheap
    repairs the one whose letters come first as text is taken.

    ``turns`` has ``conv_id, turn, role, text``. Turns stand in order of
    ``turn`` (nulls first), then role, then text. A null role or text counts as
    one space, and rows without a conv_id are one conversation.

    Returns a row for each edit: ``conv_id, place, nth`` (both give the order),
    ``turn`` (null for inserted ones), ``edit, fault, was`` (the role before),
    ``role, text, cost``. Deleted turns keep their role and text.

    Turns are sorted over the whole table, so a long conversation spreads over
    many tasks. Each cuts its part into blocks, a block becomes one step
    between states, and a conversation's steps decide where its blocks meet.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = written(
        rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32)))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id()),
        "ordered-turns",
    )
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("first"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    kinds = (
        ordered.join(firsts.select("first"), F.col("place") == F.col("first"), "left")
        .withColumn("fault", _fault(F.col("text"), F.col("first").isNotNull()))
        .select("conv_id", "place", "fault", kind.alias("kind"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", "kind", "fault")))
    blocks = written(
        kinds.groupBy("conv_id", F.shiftright("place", BLOCK_BITS)).agg(F.min("place").alias("from"), in_order.alias("turns"))
        .select("conv_id", "from", "turns.place", "turns.fault", F.array_join("turns.kind", "").alias("kinds")),
        "turn-blocks",
    )
    state = lambda i: F.get("states", i)
    joints = (
        blocks.select("conv_id", "from", _block_steps("kinds").alias("step"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("from", "step"))).alias("steps"))
        .select(F.size("steps").alias("n"), _block_states("steps.step").alias("states"), F.posexplode("steps.from").alias("i", "at"))
        .select("at", state(F.col("i")).alias("start"), state(F.col("i") + 1).alias("end"),
                F.when(F.col("i") + 1 == F.col("n"), state(F.col("n") + 1)).otherwise(-1).alias("last"))
    )
    edits = (
        blocks.join(joints, F.col("from") == F.col("at"))
        .withColumn("edits", _block_edits("kinds", "start", "end", "last"))
        .select(F.explode(F.arrays_zip("place", "fault", "edits")).alias("e"))
        .select(F.col("e.place").alias("of"), "e.fault", "e.edits")
    )
    inserted, new_role = F.upper("letter") == "I", F.when(F.col("letter").isin("i", "r"), "assistant").otherwise("user")
    cost = F.when(inserted, INSERT).when(F.col("letter") == "D", DELETE).otherwise(
        F.when(F.col("letter") == "K", 0).otherwise(REROLE) + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    )
    return (
        ordered.join(edits, F.col("place") == F.col("of"))
        .select("*", F.posexplode(F.split("edits", "")).alias("nth", "letter"))
        .select(
            "conv_id", "place", "nth", F.when(~inserted, F.col("turn")).alias("turn"), F.upper("letter").alias("edit"),
            F.when(~inserted, F.col("fault")).alias("fault"), F.when(~inserted, F.col("role")).alias("was"),
            F.when(F.col("letter").isin("K", "D"), F.col("role")).otherwise(new_role).alias("role"),
            F.when(inserted, "").otherwise(F.col("text")).alias("text"), cost.cast("long").alias("cost"),
        )
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """What ``repair_conversations`` found and did, a row for each conversation.

    ``gaps`` is how many numbers are missing among its turns; ``blank``,
    ``duplicate`` and ``truncated`` count faulty turns, ``illegal`` the places
    where the next role can't follow. ``cost`` is that of all edits, ``audit``
    their letters, and ``repaired`` the lines ``role:text`` of what is left.
    """
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    letter = F.left("was", F.lit(1))
    known = F.when(letter.isin("s", "u", "a"), letter).when(F.col("edit") != "I", "o").otherwise("")
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = edits.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).alias("gaps"), *map(count, ("blank", "duplicate", "truncated")), F.sum("cost").alias("cost"),
    )
    listed = edits.groupBy(F.col("conv_id").alias("of")).agg(
        F.array_sort(F.collect_list(F.struct("place", "nth", "edit", known.alias("known"), line.alias("line")))).alias("all")
    )
    roles = F.array_join("all.known", "")
    return faults.join(listed, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        (F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        "cost", F.array_join("all.edit", "").alias("audit"), F.array_join("all.line", "\n").alias("repaired"),
    )
