"""Personal data and secrets in texts, learnt from the votes of simple labelers.

Patterns find candidate spans in every text. Four labelers vote on each: its shape, a gazetteer of
known prefixes and domains, the words before it, and how varied its characters are. Expectation
maximisation over all candidates estimates how reliable each labeler is, without labelled data, and
with that how likely each candidate is private. A classifier of the span's own features and votes is
trained on these estimates and decides. Spans of the fixed patterns (e-mail and IP addresses, card
and phone numbers) are always kept; what the classifier accepts comes on top.

Votes and features take few values, so candidates are counted by them: the model is fitted on all
candidates of any corpus through a table of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.shared import written

# Kinds in the order in which spans with one start are listed. The first four are always kept.
FIXED = ("email", "ip", "card", "phone")
KINDS = (*FIXED, "secret", "national_phone", "spelt_email")

EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Candidates beyond the fixed patterns.
MIXED_WORD = re.compile(r"[A-Za-z0-9_/+-]{12,}")
WORDS_AND_NUMBERS = re.compile(r"(?:[A-Za-z]+|[0-9]{1,5})(?:[-_/+](?:[A-Za-z]+|[0-9]{1,5}))*|[A-Za-z]+[0-9]{1,4}")
NATIONAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{2,4}\)\x20?|[0-9]{3,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])")
SPELT_EMAIL = re.compile(r"\b[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,64}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z]{2,12})+")

# Gazetteers: how issued keys and card numbers begin, common top-level domains, private networks.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-", "AIza", "eyJ")
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
DOMAINS = ("com", "org", "net", "edu", "gov", "io", "fr", "de", "es", "it", "uk", "eu")
PRIVATE_NETWORKS = ("10.", "127.", "192.168.", "0.")
PRIVATE_WORDS = re.compile(r"(?i)passw|token|secret|api.?key|access.?key|credential|mail|phone|\bcall\b|\btel\b|mobile|\bcard\b|contact|address")
PUBLIC_WORDS = re.compile(r"(?i)version|release|licen[cs]e|section|chapter|figure|isbn|https?:|www\.|commit|sha-?\d|order no")
CONTEXT_CHARS = 24

YES, NO, ABSTAIN = 1, 0, 2
LABELERS = 4
# What a usable labeler is expected to vote (no, yes, nothing) on public and on private spans, and
# the weight of that belief against the candidates: without it, a corpus in which nearly all
# candidates are private would have its private spans split into two made-up classes.
EXPECTED_VOTES = np.array([[0.45, 0.05, 0.5], [0.05, 0.6, 0.35]])
BELIEF = 0.5
SPAN = "struct<start: int, kind: int, end: int, pattern: string>"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of the patterns that always count."""
    for start, end in emails(text):
        yield start, 0, end
    for m in IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.start(), 2, m.end()
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.start(), 3, m.end()


def other_spans(text: str) -> Iterator[tuple[int, int, int]]:
    for m in MIXED_WORD.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            yield m.start(), 4, m.end()
    for m in NATIONAL_PHONE.finditer(text):
        yield m.start(), 5, m.end()
    for m in SPELT_EMAIL.finditer(text):
        yield m.start(), 6, m.end()


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, ...]:
    """What each labeler says about a candidate: yes, no, or nothing."""
    span = text[start:end]
    if kind == 4:
        hexadecimal, capitals = re.fullmatch("[0-9a-fA-F]{16,}", span), re.fullmatch("[A-Z0-9]{16,}", span)
        shape = YES if hexadecimal or capitals else NO if WORDS_AND_NUMBERS.fullmatch(span) else ABSTAIN
        known = YES if span.startswith(KEY_PREFIXES) else ABSTAIN
    else:
        shape = YES if kind < len(FIXED) else ABSTAIN
        known = {
            0: YES if span.rpartition(".")[2].lower() in DOMAINS else ABSTAIN,
            1: NO if span.startswith(PRIVATE_NETWORKS) else YES,
            2: YES if span.startswith(CARD_PREFIXES) else ABSTAIN,
            6: YES,
        }.get(kind, ABSTAIN)
    before = text[max(0, start - CONTEXT_CHARS) : start]
    context = YES if PRIVATE_WORDS.search(before) else NO if PUBLIC_WORDS.search(before) else ABSTAIN
    variety = len(set(span)) / min(len(span), 16)
    return shape, known, context, YES if variety >= 0.5 else NO if variety < 0.3 else ABSTAIN


def features(span: str) -> tuple[int, int]:
    """Length and share of digits, in classes."""
    return min(len(span).bit_length(), 7), int(4 * sum(c.isdigit() for c in span) / len(span))


def candidates(text: str | None) -> list[dict]:
    """All candidate spans of a text in order, with the pattern of their votes and features."""
    if not text or not re.search(r"[0-9@]|[(\[]at[)\]]", text):
        return []
    found = sorted(fixed_spans(text))
    taken = bytearray(len(text))
    for start, _, end in found:
        taken[start:end] = b"\1" * (end - start)
    for start, kind, end in other_spans(text):
        if taken.find(1, start, end) < 0:
            found.append((start, kind, end))
            taken[start:end] = b"\1" * (end - start)
    return [
        {"start": s, "kind": k, "end": e, "pattern": ",".join(map(str, (k, *votes(text, s, k, e), *features(text[s:e]))))}
        for s, k, e in sorted(found)
    ]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How likely each vote pattern is private, and each labeler's share of votes given the truth.

    ``patterns``: one row of votes each. Labelers are taken as independent given the truth; the
    first guess is the balance of votes.
    """
    said = patterns[:, :, None] == np.arange(3)
    likely = np.clip(0.5 + 0.25 * (said[:, :, YES].sum(axis=1) - said[:, :, NO].sum(axis=1)), 0.05, 0.95)
    shares = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        for truth, weight in enumerate((counts * (1 - likely), counts * likely)):
            belief = 1 + BELIEF * counts.sum()
            shares[truth] = (np.einsum("p,plv->lv", weight, said) + belief * EXPECTED_VOTES[truth]) / (weight.sum() + belief)
        # Public and private count as equally likely before any vote, whatever fills the corpus.
        logs = np.einsum("plv,tlv->tp", said, np.log(shares))
        likely = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return likely, shares


def train(counts: Mapping[str, int], rounds: int = 300, step: float = 1.0) -> dict[str, float]:
    """Probability that a candidate of each pattern is private, by the final classifier."""
    if not counts:
        return {}
    names = sorted(counts)
    table, weight = np.array([[int(x) for x in n.split(",")] for n in names]), np.array([counts[n] for n in names], "float64")
    target, _ = estimate(table[:, 1 : 1 + LABELERS], weight)
    # Logistic regression on one column per value of each feature.
    inputs = np.hstack([np.ones((len(names), 1)), *[(c[:, None] == np.unique(c)).astype("float64") for c in table.T]])
    # By logarithm, so that patterns seen everywhere don't drown the rare ones.
    coefficients, weight = np.zeros(inputs.shape[1]), np.log1p(weight) / np.log1p(weight).sum()
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-inputs @ coefficients))
        hessian = inputs.T @ ((weight * guess * (1 - guess))[:, None] * inputs) + 1e-3 * np.eye(inputs.shape[1])
        change = step * np.linalg.solve(hessian, inputs.T @ (weight * (target - guess)) - 1e-3 * coefficients)
        coefficients += change
        if np.abs(change).max() < 1e-6:
            break
    return dict(zip(names, (1 / (1 + np.exp(-inputs @ coefficients))).tolist()))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def of_kind(kind: int):
    return lambda span: span["kind"] == kind


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: ``key``, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    Offsets are in characters, ends exclusive. Counts and checksum are those of the fixed patterns;
    ``spans`` lists these and all that the classifier finds private with a probability of ``least``
    or more. Null and empty texts have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("pattern", pa.string())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = pa.array([candidates(t) for t in part.column(1).to_pylist()], kind)
                yield pa.RecordBatch.from_arrays([part.column(0), found], names=[key, "found"])

    found = written(docs.select(F.col(key).cast("long"), text).mapInArrow(find, f"{key} long, found array<{SPAN}>"), "spans")
    counts = found.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count().collect()
    accepted = [p for p, likely in train({r["pattern"]: r["count"] for r in counts}).items() if likely >= least]
    fixed = F.filter("found", lambda s: s["kind"] < len(FIXED))
    kept = F.filter("found", lambda s: (s["kind"] < len(FIXED)) | s["pattern"].isin(accepted))
    return found.select(
        key,
        *[F.size(F.filter("found", of_kind(k))).cast("long").alias(f"n_{name}") for k, name in enumerate(FIXED)],
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(kept).alias("spans"),
    )
