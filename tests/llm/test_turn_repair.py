"""Repair of conversations, against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import product

import pytest

from curatio.llm.turn_repair import repair_conversations, text_digests

SCHEMA = "conv_id long, turn long, role string, text string, fault string, sign int"
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple]) -> tuple:
    """Faults, cost, edits and repaired lines of one conversation, by the cheapest path through all edits."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, lines = heapq.heappop(paths)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, edits, lines
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(2, "I", 0, r, f"{ROLES[r]}:") for r in ROLES]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append((3, "D", 1, "", None))
            if faults[at] in ("", "truncated"):
                extra = faults[at] == "truncated"
                steps += [(2 + extra, "R", 1, r, f"{ROLES[r]}:{text}") for r in ROLES]
                steps.append((0 + extra, "K", 1, role[:1] or "?", f"{role}:{text}"))
        for price, edit, used, role, line in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(paths, (cost + price, edits + edit, at + used, roles + role, lines + ((line,) if line is not None else ())))


@pytest.fixture(scope="module")
def chats() -> dict[int | None, list[tuple]]:
    """All role orders of three turns with varied texts, and odd conversations."""
    texts = ["Is it wet?", "cut off here", " \t", "Yes. ", "Is it wet?"]
    found = {}
    for k, roles in enumerate(product(["system", "user", "assistant", "tool"], repeat=3)):
        found[k] = [(n, role, texts[(k + n * n) % 5]) for n, role in enumerate(roles)]
    found[100] = [(n, "user", f"Turn {n}." * 3) for n in range(300)]
    found[101] = [(5, "", "No role."), (None, "user", "No number."), (5, "user", "Same number"), (9, "user", "Later.")]
    found[102] = [(1, "user", "Again."), (1, "user", "Again."), (2, "assistant", "é漢\n.")]
    found[103] = [(1, "user", ""), (2, "user", " ")]
    found[None] = [(1, "assistant", "No key.")]
    return found


def test_repairs_equal_a_plain_search(spark, chats):
    rows = [(k, *turn, "clash", 7) for k, turns in chats.items() for turn in turns]
    reports, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    digests = {r.conv_id: r.sha256 for r in text_digests(turns).collect()}
    found = {r.conv_id: r for r in reports.collect()}
    assert found.keys() == chats.keys()
    for key, chat in chats.items():
        faults, cost, edits, lines = cheapest(chat)
        row = found[key]
        assert ([row.blank, row.duplicate, row.truncated], row.cost, row.audit) == (faults, cost, edits), key
        assert digests.get(key, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest(), key
    assert (found[101].gaps, found[100].gaps, found[None].gaps) == (3, 0, 0)
    assert (found[100].illegal, found[102].illegal) == (299, 1)


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, None, None, None, None)]
    reports, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    row = reports.first()
    assert (row.gaps, row.blank, row.cost, row.audit, turns.count()) == (0, 1, 3, "D", 0)
    reports, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (reports.count(), turns.count(), text_digests(turns).count()) == (0, 0, 0)
