"""Chat records of any known layout as canonical turns and as training text with a loss mask.

A record is one JSON document: a single message, a prompt with its response, an instruction, or a
whole list of messages. The hash of its nested field paths selects the declared mapping that says
where roles and texts are. Only paths that some mapping uses count, so an id, a source or scores
beside the texts change nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Said:
    """One turn: a fixed role, or the role at a path, and the texts at ``paths`` joined by blank lines."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Listed:
    """A list of turns at ``path`` whose items name their role and text in two fields."""

    path: str
    role: str
    text: str


@dataclass(frozen=True)
class Layout:
    """What the turns of a record are; ``repeated`` names fields that say the same once more."""

    turns: tuple[Said | Listed, ...]
    repeated: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        """Nested field paths that records of this layout have, those of list items after ``[*]``."""
        found = set(self.repeated)
        for rule in self.turns:
            if isinstance(rule, Listed):
                found |= {f"{rule.path}[*].{rule.role}", f"{rule.path}[*].{rule.text}"}
            else:
                found |= {path for path in (rule.role, *rule.paths) if path.startswith("$")}
        return found


SYSTEM, MESSAGES, CONVERSATIONS = Said("system", ("$.system",)), Listed("$.messages", "role", "content"), Listed("$.conversations", "from", "value")
INSTRUCTION, WITH_INPUT = Said("user", ("$.instruction",)), Said("user", ("$.instruction", "$.input"))
PROMPT, OUTPUT = Said("user", ("$.prompt",)), Said("assistant", ("$.output",))
LAYOUTS = (
    Layout((Said("$.role", ("$.content",)),)),
    Layout((Said("$.role", ("$.text",)),)),
    Layout((Said("$.message.role", ("$.message.content",)),)),
    Layout((MESSAGES,)),
    Layout((SYSTEM, MESSAGES)),
    Layout((CONVERSATIONS,)),
    Layout((SYSTEM, CONVERSATIONS)),
    Layout((SYSTEM,)),
    Layout((PROMPT,)),
    Layout((Said("assistant", ("$.response",)),)),
    Layout((PROMPT, Said("assistant", ("$.response",)))),
    Layout((PROMPT, Said("assistant", ("$.completion",)))),
    Layout((INSTRUCTION, OUTPUT)),
    Layout((WITH_INPUT, OUTPUT)),
    # Instruction sets often add the whole exchange as one text.
    Layout((INSTRUCTION, OUTPUT), repeated=("$.text",)),
    Layout((WITH_INPUT, OUTPUT), repeated=("$.text",)),
)
# Other names that sources give to roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

START, END = "<|im_start|>", "<|im_end|>"
TURN = "struct<role: string, text: string>"


def _at_path(record: Column, path: str) -> Column:
    """The path if the record has it, marked where its value is no single one; else null."""

    def nested(value: Column) -> Column:
        return F.regexp_like(F.schema_of_variant(value), F.lit("^(OBJECT|ARRAY)<"))

    above, _, field = path.partition("[*]")
    if field:
        values = F.transform(F.try_variant_get(record, above, "array<variant>"), lambda item: F.variant_get(item, f"${field}", "variant"))
        has, is_nested = F.exists(values, lambda v: v.isNotNull()), F.exists(values, lambda v: v.isNotNull() & nested(v))
    else:
        value = F.variant_get(record, path, "variant")
        has, is_nested = value.isNotNull(), nested(value)
    return F.when(has & is_nested, path + "{}").when(has, path)


def field_paths(record: Column, layouts: tuple[Layout, ...]) -> Column:
    """Nested field paths of a variant that any of the layouts uses, in order; other fields don't count."""
    known = sorted(set().union(*[layout.paths() for layout in layouts]))
    return F.concat_ws(", ", *[_at_path(record, path) for path in known])


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def _named(rule: Listed):
    return lambda item: F.struct(item[rule.role].alias("role"), item[rule.text].alias("text")).cast(TURN)


def _turns(record: Column, layout: Layout) -> Column:
    """Array of canonical turns of a record that has this layout."""
    parts = []
    for rule in layout.turns:
        if isinstance(rule, Listed):
            items = F.variant_get(record, rule.path, f"array<struct<`{rule.role}`: string, `{rule.text}`: string>>")
            parts.append(F.transform(items, _named(rule)))
        else:
            role = F.variant_get(record, rule.role, "string") if rule.role.startswith("$") else F.lit(rule.role)
            text = F.concat_ws("\n\n", *[F.nullif(F.variant_get(record, p, "string"), F.lit("")) for p in rule.paths])
            parts.append(F.array(F.struct(role.alias("role"), text.alias("text")).cast(TURN)))
    return F.concat(*parts)


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn, with ``layout`` (its known field paths), ``position`` (from 0), ``role`` and ``text``.

    The other columns are kept. Null roles and texts are empty. A record that is null, no JSON, has
    no turns or field paths without a mapping gives one row with a null position, so nothing
    vanishes unseen.
    """
    parsed = records.withColumn("_record", F.try_parse_json(record)).withColumn("layout", field_paths(F.col("_record"), layouts))
    print_ = fingerprint(F.col("layout"))
    turns = F.lit(None).cast(f"array<{TURN}>")
    for layout in layouts:
        turns = F.when(print_ == fingerprint(F.lit(", ".join(sorted(layout.paths())))), _turns(F.col("_record"), layout)).otherwise(turns)
    kept = [c for c in records.columns if c not in (record, "layout", "position", "role", "text")]
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    role = F.coalesce(names[F.col("_turn.role")], F.col("_turn.role"))
    return parsed.select(*kept, "layout", F.posexplode_outer(turns).alias("position", "_turn")).select(
        *kept,
        "layout",
        "position",
        F.when(F.col("position").isNotNull(), F.coalesce(role, F.lit(""))).alias("role"),
        F.when(F.col("position").isNotNull(), F.coalesce("_turn.text", F.lit(""))).alias("text"),
    )


def escaped(text: Column) -> Column:
    """Text without any control string: ``<|`` gets a backslash inside, and so does what looks escaped."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """Adds ``formatted``, a turn's training text, and ``loss_start``/``loss_end``, the part to learn from.

    A conversation's training text is the ``formatted`` of its turns in order; it stays one row per
    turn, so that a conversation of any length needs no single string. The loss mask covers the
    texts of assistants, in characters from the start of ``formatted``. Roles keep to one line.
    """
    role = F.replace(F.replace(escaped(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escaped(F.col("text"))
    learnt = F.col("role") == "assistant"
    return turns.select(
        *[c for c in turns.columns if c not in ("formatted", "loss_start", "loss_end")],
        F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
        F.when(learnt, F.length(head)).cast("long").alias("loss_start"),
        F.when(learnt, F.length(head) + F.length(body)).cast("long").alias("loss_end"),
    )


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    if not formatted.startswith(START) or not formatted.endswith(END + "\n"):
        raise ValueError(f"not a formatted turn: {formatted[:40]!r}")
    role, _, text = formatted[len(START) : -len(END) - 1].partition("\n")
    return unescaped(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescaped(text)


DIGEST = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_chats(formatted: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Reads formatted turns back and sums up each conversation, to compare it with its source.

    Returns ``key``, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (all text under the loss mask) and formatted_chars. Turns come in
    order of ``order``, equal ones by position and text. A conversation streams through its task
    turn by turn, so its length doesn't bound memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(key, pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        current, state, done = None, None, []

        def finish() -> None:
            if state:
                n, turns, lost, loss, chars = state
                done.append((current, n, turns.hexdigest(), lost, loss.hexdigest(), chars))

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in done], schema.types[k]) for k in range(len(schema))], schema=schema
            )
            done.clear()
            return batch

        for batch in batches:
            for chat, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or chat != current:
                    finish()
                    current, state = chat, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                if text is None:
                    continue
                state[0] += 1
                state[1].update("{}\n{}\n".format(*read_turn(text)).encode())
                if start is not None:
                    learnt = unescaped(text[start:end])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(text)
            yield rows()
        finish()
        yield rows()

    return (
        formatted.select(F.col(key).cast("long"), order, "position", "formatted", "loss_start", "loss_end")
        .repartition(key)
        .sortWithinPartitions(key, order, "position", "formatted")
        .select(key, "formatted", "loss_start", "loss_end")
        .mapInArrow(digest, f"{key} long, {DIGEST}")
    )
