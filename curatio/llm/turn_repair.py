"""Repair of conversations whose turns are missing, empty, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn, then user and assistant turns in pairs. Every turn
becomes one sign for its role and its fault, and a conversation the string of its signs. What the
cheapest repair does from some turn on depends only on the signs from there to the end and on the
last role kept before, so strings are read from their ends: conversations that end alike share the
nodes of one automaton, and each node holds the cost and the edits up to the end once per last role.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.llm.shared import written

# Edits, in the order that decides between equally cheap repairs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# Added for a turn that breaks off and stays.
CUT_OFF_COST = 1

# What came last: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
ROLE_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The role that can be put next, by what came last.
FOLLOWING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# Sign of a turn that has to go; other turns have their role's initial, in upper case if cut off.
LOST, OTHER_ROLE = "x", "o"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def marked_turns(turns: DataFrame, key: str, order: str) -> DataFrame:
    """Every turn with its number ``at`` in the conversation, its fault, its sign and how it follows the one before."""
    rows = turns.select(key, F.col(order).alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy(key).orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    like = Window.partitionBy(key, "role", "text").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.regexp_like("text", F.lit(NOT_SPACE)), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.regexp_like("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "truncated")
    )
    sign = F.when(initial.isin(*ROLE_STATES), initial).otherwise(OTHER_ROLE)
    return (
        rows.withColumn("copy", F.row_number().over(like))
        .select(
            key, "turn", "role", "text", fault.alias("fault"),
            F.row_number().over(in_order).alias("at"),
            F.concat(F.lag(initial).over(in_order), initial).alias("pair"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
        )
        .withColumn("sign", F.when(F.col("fault").isin("blank", "duplicate"), LOST).when(F.col("fault") == "truncated", F.upper(sign)).otherwise(sign))
    )


class Node:
    """One ending of conversations: per state the least cost up to the end and the edits that reach it.

    Edits are linked cells ``(edit, cells after it)``, so that endings share them.
    """

    def __init__(self, sign: str | None = None, after: Node | None = None):
        if after is None:
            found = {s: {"": (0, None)} if s in (NOTHING, ASSISTANT) else {} for s in STATES}
        else:
            found = {s: dict(self.choices(sign, after, s)) for s in STATES}
        costs = {s: min((c for c, _ in found[s].values()), default=float("inf")) for s in STATES}
        # An insertion leads to another state of the same node; two in a row reach all that can gain.
        for _ in range(2):
            costs = {s: min(costs[s], COST[INSERT] + costs[FOLLOWING[s]]) for s in STATES}
        self.costs, self.edits = costs, {}
        # States that insert take the cells of the state they lead to, which is cheaper and thus done before.
        for s in sorted(STATES, key=costs.get):
            if COST[INSERT] + costs[FOLLOWING[s]] == costs[s]:
                found[s][INSERT] = costs[s], self.edits[FOLLOWING[s]]
            edit = min(e for e, (cost, _) in found[s].items() if cost == costs[s])
            self.edits[s] = (edit, found[s][edit][1]) if edit else None

    @staticmethod
    def choices(sign: str, after: Node, state: int) -> Iterator[tuple[str, tuple]]:
        """Edits of the node's own turn, with their cost up to the end and the edits after them."""
        yield DELETE, (COST[DELETE] + after.costs[state], after.edits[state])
        if sign == LOST:
            return
        extra, role, following = CUT_OFF_COST * sign.isupper(), ROLE_STATES.get(sign.lower()), FOLLOWING[state]
        yield REROLE, (COST[REROLE] + extra + after.costs[following], after.edits[following])
        if role == following or (role == SYSTEM and state == NOTHING):
            yield KEEP, (COST[KEEP] + extra + after.costs[role], after.edits[role])


def cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds cost and edits to rows whose last column has the signs from last to first, in sorted order.

    Only the nodes of the latest conversation are held: in sorted order, what the next one shares
    with any before it, it shares with the latest.
    """
    latest, nodes = "", [Node()]
    for batch in batches:
        costs, audits = [], []
        for signs in batch.columns[-1].to_pylist():
            del nodes[len(commonprefix([latest, signs])) + 1 :]
            for sign in signs[len(nodes) - 1 :]:
                nodes.append(Node(sign, nodes[-1]))
            latest, edits, cell = signs, [], nodes[-1].edits[NOTHING]
            while cell:
                edits.append(cell[0])
                cell = cell[1]
            costs.append(nodes[-1].costs[NOTHING])
            audits.append("".join(edits))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=[*batch.schema.names[:-1], "cost", "audit"]
        )


def conversation_reports(marked: DataFrame, key: str) -> DataFrame:
    """One row per conversation: gaps in its numbering, counts of faults, and the cheapest repair."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    signs = marked.groupBy(key).agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.expr("listagg(sign) WITHIN GROUP (ORDER BY at DESC)").alias("signs"),
    )
    schema = T.StructType([*signs.schema.fields[:-1], T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
    # The key splits conversations of the same signs, however common, over several tasks.
    return signs.repartitionByRange("signs", key).sortWithinPartitions("signs").mapInArrow(cheapest_edits, schema)


def repaired_turns(marked: DataFrame, reports: DataFrame, key: str) -> DataFrame:
    """The turns after the repair: key, ``place`` (from 1), role and text. Inserted turns are empty."""
    steps = reports.select(key, F.posexplode(F.regexp_extract_all("audit", F.lit("."), F.lit(0))).alias("step", "edit"))
    whole = Window.partitionBy(key)
    so_far = whole.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    stays, own = F.col("edit") != DELETE, F.col("edit") != INSERT
    steps = steps.select(
        F.col(key).alias("_key"), "edit",
        F.when(own, F.count_if(own).over(so_far)).alias("_at"),
        F.count_if(stays).over(so_far).alias("place"),
        # An odd number of turns begins with a system turn.
        (F.count_if(stays).over(whole) % 2).alias("first"),
    ).where(stays)
    kept = marked.select(key, "at", "role", "text")
    found = steps.join(kept, F.col("_key").eqNullSafe(F.col(key)) & (F.col("_at") == F.col("at")), "left")
    given = F.when((F.col("place") - F.col("first")) % 2 == 1, "user").otherwise("assistant")
    return found.select(
        F.col("_key").alias(key), "place", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(given).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> tuple[DataFrame, DataFrame]:
    """Finds faults and the cheapest repair of every conversation in ``turns`` (key, order, role, text).

    Returns a report and the repaired turns. The report has one row per conversation:

    * ``gaps``: numbers missing between the first and the last turn;
    * ``blank``, ``duplicate`` (role and text came before) and ``truncated`` (no closing mark at the
      end): turns by their first fault;
    * ``illegal``: neighbours whose roles can't follow each other;
    * ``cost`` and ``audit``: the cheapest repair, a letter per edit: Keep, Rerole, Delete, Insert.

    Blank and duplicate turns are always deleted. Null roles and texts count as one space, turns
    without a number come first, and turns of the same number are ordered by role and text. A null
    key is a conversation of its own. Other columns are ignored; no rows give no conversations.
    """
    marked = written(marked_turns(turns, key, order), "turns")
    reports = written(conversation_reports(marked, key), "reports")
    return reports, repaired_turns(marked, reports, key)


def text_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``sha256`` of each conversation's lines ``role:text``, joined by line feeds.

    Turns stream through their task, so the length of a conversation doesn't bound memory.
    """
    schema = T.StructType([turns.schema[key], T.StructField("sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for chat, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = chat, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield table(done, batch.schema.types[0])
            kind = batch.schema.types[0]
        if state:
            yield table([(current, state.hexdigest())], kind)

    def table(rows: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], names=[key, "sha256"])

    return turns.select(key, "place", "role", "text").repartition(key).sortWithinPartitions(key, "place").mapInArrow(digest, schema)
