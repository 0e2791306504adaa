"""Personal data by patterns, made consistent within documents by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Other
mentions of the same data often miss the pattern: a phone number without its
country code, or the name of a mailbox alone. Every such mention is a node of a
conditional random field, linked to its neighbour in the text and, by skip
links, to mentions with the same characters. Messages are passed along these
links until each mention has a label; what a pattern found keeps its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderyard.sources.inputs import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,end:long,base:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
#: A name with dots starts where no name's character stands before it, so that a long run of letters is read once.
_MENTION = re.compile(r"\(?[0-9][0-9 ().-]*[0-9]|(?<![A-Za-z0-9_%+-])[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)+")

#: Log-potentials: a mention without a pattern on its own, equal labels of neighbours in the text, and equal labels
#: of mentions with the same characters.
PLAIN, NEIGHBOUR, SAME = 2.0, 0.2, 5.0
ROUNDS = 10
#: Digits that two numbers must share at their ends, and the shortest mailbox name, to count as the same data.
SHARED_DIGITS, MAILBOX_CHARS = 7, 5


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of everything that a pattern finds, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _characters(text: str, kind: int | None) -> str | None:
    """What makes two mentions the same: the last digits of a number, or the name of a mailbox."""
    if kind == 0 or kind is None and re.search("[A-Za-z]", text):
        name = text.partition("@")[0].lower()
        return name if len(name) >= MAILBOX_CHARS and re.search("[0-9._]", name) else None
    digits = _NOT_DIGIT.sub("", text)
    return digits[-SHARED_DIGITS:] if len(digits) >= SHARED_DIGITS else None


def label_mentions(found: list[int | None], same: list[str | None]) -> np.ndarray:
    """The label of each mention: 0 for none, else 1 + kind, by loopy message passing.

    found: the kind that a pattern gave, if any; it is the mention's label for
    certain. Every other mention is linked to one with the same characters that
    a pattern found: the last before it, or else the first after it. So however
    often a mention is repeated, each repeat hears of the pattern directly.
    """
    n, labels = len(found), len(KINDS) + 1
    fixed = np.array([kind is not None for kind in found], bool)
    label = np.array([0 if kind is None else kind + 1 for kind in found], np.int64)
    own = np.zeros((n, labels))
    own[~fixed, 0] = PLAIN
    edges = [(i, i + 1, NEIGHBOUR) for i in range(n - 1)]
    first: dict[str | None, int] = {}
    for i in np.flatnonzero(fixed):
        first.setdefault(same[i], i)
    last = dict(first)
    for i, name in enumerate(same):
        if name is not None and name in last:
            if fixed[i]:
                last[name] = i
            else:
                edges.append((last[name], i, SAME))
    if not edges:
        return label
    a, b, weight = (np.array(x) for x in zip(*edges))
    source, target, weight = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([weight, weight])
    back = np.roll(np.arange(len(source)), len(a))
    messages = np.zeros((len(source), labels))
    certain = np.flatnonzero(fixed[source])
    messages[certain, label[source[certain]]] = weight[certain]
    open_ = np.flatnonzero(~fixed[source])
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        rest = belief[source[open_]] - messages[back[open_]]
        # Equal labels add the weight; all others pass what the sender believes of them together.
        total = np.logaddexp.reduce(rest, axis=1, keepdims=True)
        new = np.logaddexp(total, rest + np.log(np.expm1(weight[open_]))[:, None])
        messages[open_] = (messages[open_] + new - new.max(axis=1, keepdims=True)) / 2
    belief = own.copy()
    np.add.at(belief, target, messages)
    return np.where(fixed, label, belief.argmax(axis=1))


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, found by a pattern), by start and then kind; what patterns find always stays."""
    base = pattern_spans(text)
    if not base:
        return []
    names = {_characters(text[a:b], kind) for a, kind, b in base} - {None}
    mentions: list[tuple[int, int | None, int]] = list(base)
    covered, k = sorted((a, b) for a, _, b in base), 0
    for m in _MENTION.finditer(text):
        while k < len(covered) and covered[k][1] <= m.start():
            k += 1
        if (k == len(covered) or covered[k][0] >= m.end()) and _characters(m[0], None) in names:
            mentions.append((m.start(), None, m.end()))
    spans = [(a, kind, b, True) for a, kind, b in base]
    if len(mentions) > len(base):
        mentions.sort(key=lambda x: (x[0], x[2]))
        labels = label_mentions([kind for _, kind, _ in mentions], [_characters(text[a:b], kind) for a, kind, b in mentions])
        spans += [(a, int(label) - 1, b, False) for (a, kind, b), label in zip(mentions, labels) if kind is None and label]
    return [(KINDS[kind], a, b, by_pattern) for a, kind, b, by_pattern in sorted(spans)]


def find_personal_data(text: Column) -> Column:
    """All spans of a text, in code points with the end excluded; null counts as empty."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        fields = ("kind", "start", "end", "base")
        return texts.map(lambda x: [dict(zip(fields, span)) for span in personal_spans(x or "")])

    return find(F.coalesce(text, F.lit("")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def list_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a checksum of what patterns find, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", find_personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
