"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings.  Beyond them, every unbroken string of key characters is
scanned with a sliding window: the Shannon entropy of the window, kept up to
date by adding one character and removing another, is compared with the limit
for the kinds of characters that occur.  Strings on the allow-list (such as
UUIDs, dates and words with hyphens) are no secrets.  Addresses, paths, file names and
identifiers are words and numbers joined by separators or by capitals; such parts are
left out before the scan.

Places are code points, the end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame

from rollcall.llm.batches import map_rows

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings long enough for the sliding window.
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)

#: Bits per character that a window must reach, by the kinds of characters in it.
ENTROPY_LIMITS = {"hex": 3.0, "digits_letters": 3.6, "mixed_case": 3.9}

ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[0-9+/_=-]+"  # numbers, dates, rules drawn with characters
    r"|([A-Z]?[a-z]*[-_/+=])*[A-Z]?[a-z]*"  # words, joined or alone
    r"|[A-Z+/_=-]+"  # words in capitals
)

#: Parts of a string between separators, and the words that a part is made of.
PART = re.compile(r"[A-Za-z0-9]+")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Characters per word of a readable part, at least; four digits count as a word.
READABLE = 3.2
#: Parts up to this length say nothing by themselves.
SHORT_PART = 4

Span = tuple[int, str, int]


def known_forms(text: str) -> list[Span]:
    """Spans of the known forms, each kind on its own from left to right."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def _limit(digits: int, upper: int, lower: int, beyond_hex: int) -> float | None:
    """The entropy limit for a window with these numbers of characters; none for words and plain numbers."""
    if digits and upper + lower and not beyond_hex:
        return ENTROPY_LIMITS["hex"]
    if digits and upper + lower:
        return ENTROPY_LIMITS["digits_letters"]
    if upper >= 4 and lower >= 4:
        return ENTROPY_LIMITS["mixed_case"]
    return None


def random_runs(text: str) -> list[tuple[int, int]]:
    """Parts of a string whose windows of :data:`WINDOW` characters look random, merged where they overlap."""
    terms = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]
    counts: dict[str, int] = {}
    kinds = [0, 0, 0, 0]
    total, found = 0.0, []

    def count(char: str, step: int) -> float:
        n = counts.get(char, 0)
        counts[char] = n + step
        kinds[0 if char.isdigit() else 1 if char.isupper() else 2 if char.islower() else 3] += step
        if char.isalpha() and char.lower() > "f":
            kinds[3] += step
        return terms[n + step] - terms[n]

    for end, char in enumerate(text, 1):
        if end > WINDOW:
            total += count(text[end - WINDOW - 1], -1)
        total += count(char, 1)
        if end < WINDOW:
            continue
        limit = _limit(*kinds)
        if limit is not None and log2(WINDOW) - total / WINDOW >= limit:
            start = end - WINDOW
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


def unreadable(string: str) -> list[tuple[int, int]]:
    """Stretches of a string between parts that are words and numbers."""
    found: list[tuple[int, int]] = []
    going = False
    for part in PART.finditer(string):
        length = part.end() - part.start()
        if length <= SHORT_PART:
            continue
        words = len(WORDS.findall(part[0])) + sum(map(str.isdigit, part[0])) / 4
        if length >= READABLE * words:
            going = False
        elif going:
            found[-1] = (found[-1][0], part.end())
        else:
            found.append(part.span())
            going = True
    return found


def find_secrets(text: str | None) -> list[Span]:
    """All spans ``(start, kind, end)`` of a text, by start, then kind."""
    text = text or ""
    found = known_forms(text)
    for string in CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(string[0]):
            continue
        for start, end in unreadable(string[0]):
            start, end = string.start() + start, string.start() + end
            found += [(start + a, "entropy", start + b) for a, b in random_runs(text[start:end])]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1]), span[2]))


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by ``<SECRET>``; overlapping spans become one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], "<SECRET>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The spans of each document: ``doc_id`` and ``spans``, an array of start, kind and end."""

    def rows(columns: dict[str, list]) -> dict[str, list]:
        found = [[{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(text)] for text in columns["text"]]
        return {"doc_id": columns["doc_id"], "spans": found}

    docs = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text")
    return map_rows(docs, rows, "doc_id bigint, spans array<struct<start: bigint, kind: string, end: bigint>>")
