"""Conversations repaired to a legal order of roles at the least cost, then rendered.

A legal conversation is an optional system turn, then user and assistant in
turn.  A turn whose role is out of order can take another role, join the turn
before it, or have an empty turn put before it; each has a cost, and dynamic
programming over the roles finds the cheapest repair of the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.tables import read_table

ROLES = ("system", "user", "assistant")
#: Roles that may follow each role; None is the start.
_NEXT = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


class Costs(NamedTuple):
    """An empty turn costs less than a false label, and instructions are the last to be given or taken away."""

    merge: float = 1.0
    insert: float = 1.25
    relabel: float = 1.5  # between user and assistant
    relabel_system: float = 4.0  # to or from system
    name: float = 0.25  # giving user or assistant to a turn without a known role
    name_system: float = 2.0

    def change(self, given: str | None, role: str) -> float:
        """Cost of calling a turn ``role``."""
        if given == role:
            return 0.0
        if given not in ROLES:
            return self.name_system if role == "system" else self.name
        return self.relabel_system if "system" in (given, role) else self.relabel


class Step(NamedTuple):
    role: str
    merged: bool = False
    inserted: str | None = None  # role of the empty turn before it


@lru_cache(maxsize=100_000)
def repair(roles: tuple[str | None, ...], costs: Costs = Costs()) -> tuple[float, tuple[Step, ...]]:
    """Least cost and what becomes of each turn, the first of equals in the order of ``ROLES``."""
    best: dict[str | None, tuple[float, tuple | None]] = {None: (0.0, None)}  # by last role: cost, linked steps
    for given in roles:
        new: dict[str | None, tuple[float, tuple | None]] = {}
        for last, (cost, steps) in best.items():
            for role in ROLES:
                change = costs.change(given, role)
                ways = []
                if role in _NEXT[last]:
                    ways.append((0.0, Step(role)))
                elif role == last:
                    ways.append((costs.merge, Step(role, merged=True)))
                ways += [(costs.insert, Step(role, inserted=x)) for x in _NEXT[last] if role in _NEXT[x]]
                for more, step in ways:
                    total = cost + change + more
                    if role not in new or total < new[role][0]:
                        new[role] = (total, (steps, step))
        best = new
    cost, linked = min(best.values(), key=lambda x: x[0])
    steps = []
    while linked:
        linked, step = linked
        steps.append(step)
    return cost, tuple(reversed(steps))


def render(steps: tuple[Step, ...], contents: list[str | None]) -> str:
    """The repaired turns between role markers; markers inside a text are broken up."""
    turns: list[tuple[str, str]] = []
    for step, content in zip(steps, contents):
        content = (content or "").replace("<|", "< |")
        if step.inserted:
            turns.append((step.inserted, ""))
        if step.merged:
            turns[-1] = (step.role, f"{turns[-1][1]}\n{content}".strip("\n"))
        else:
            turns.append((step.role, content))
    return "".join(f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns)


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: key, ``n_turns`` given, merges, relabels, insertions, ``cost`` and ``rendered``.

    Turns are taken by number, null first, equal numbers by role and text; a
    turn repeated whole counts once.  Role names are trimmed and lower-cased,
    and null or unknown ones take the role that fits.  A null text is empty.  A
    row without a conversation is a conversation of its own.  The turns of one
    conversation meet in one task, as they become one text.
    """
    name = F.lower(F.trim(F.col(role).cast("string")))
    rows = turns.select(F.col(key).alias("key"), F.struct(
        F.col(turn).alias("turn"), name.alias("role"), F.col(text).cast("string").alias("text")).alias("said"))
    alone = F.when(F.col("key").isNull(), F.monotonically_increasing_id())
    whole = (rows.groupBy("key", alone.alias("alone"))
             .agg(F.sort_array(F.array_distinct(F.collect_list("said"))).alias("said"))
             .select("key", "said.role", "said.text"))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for roles, contents in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                cost, steps = repair(tuple(roles), costs)
                out.append((len(steps), sum(s.merged for s in steps), sum(s.role != r for s, r in zip(steps, roles)),
                            sum(s.inserted is not None for s in steps), cost, render(steps, contents)))
            kinds = [pa.int64()] * 4 + [pa.float64(), pa.string()]
            columns = [pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns],
                ["key", "n_turns", "n_merged", "n_relabelled", "n_inserted", "cost", "rendered"])

    kind = whole.schema["key"].dataType.simpleString()
    return whole.mapInArrow(form, f"key {kind}, n_turns bigint, n_merged bigint, n_relabelled bigint, "
                                  "n_inserted bigint, cost double, rendered string").withColumnRenamed("key", key)


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair and render every conversation of ``conversations``."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
