"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed with a rolling polynomial; of each
``WINDOW`` hashes in a row the smallest is kept, the rightmost if several are
equal, together with its place.  Two texts that share a run of at least
``GRAM + WINDOW - 1`` characters therefore share a kept hash.

A text shorter than ``GRAM`` is one gram; null and empty texts keep nothing and
are alike only to each other.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from rollcall.llm.batches import map_rows, mix

#: Characters of a gram.
GRAM = 8
#: Hashes of which one is kept.
WINDOW = 8

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Fingerprint(NamedTuple):
    """Kept hashes (32 bits) and their places, in text order."""

    hashes: np.ndarray
    places: np.ndarray

    def __str__(self) -> str:
        """Base64 of the hashes, then of the steps between places (each below ``WINDOW`` + 1)."""
        steps = np.diff(self.places, prepend=0).astype(np.uint8)
        return base64.b64encode(self.hashes.astype("<u4").tobytes() + steps.tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """Shared hashes over all hashes of both (0 to 1)."""
        a, b = np.unique(self.hashes), np.unique(other.hashes)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 1.0


def _doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """Combine every ``width`` neighbours, from combinations of half as many."""
    done, whole = 1, values
    parts = []
    for bit in bin(width)[:1:-1]:
        if bit == "1":
            parts.append((done, whole))
        width_ahead = done
        whole = join(whole[:-width_ahead], whole[width_ahead:], width_ahead) if len(whole) > width_ahead else whole[:0]
        done *= 2
    length, found = parts.pop()
    while parts:
        more, tail = parts.pop()
        count = len(values) - length - more + 1
        found = join(found[:count], tail[length : length + count], more)
        length += more
    return found


def fingerprint(text: str | None) -> Fingerprint:
    """The winnowed hashes of a text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return Fingerprint(np.empty(0, np.uint32), np.empty(0, np.int64))
    powers = {n: np.uint64(pow(int(_BASE), n, 1 << 64)) for n in range(1, GRAM + 1)}
    hashes = _doubled(codes, min(GRAM, len(codes)), lambda a, b, n: a * powers[n] + b)
    hashes = mix(hashes) >> np.uint64(32)
    # The smallest hash wins, then the rightmost place.
    last = np.uint64(len(hashes) - 1)
    ordered = (hashes << np.uint64(32)) | (last - np.arange(len(hashes), dtype=np.uint64))
    kept = _doubled(ordered, min(WINDOW, len(hashes)), lambda a, b, n: np.minimum(a, b))
    kept = kept[np.concatenate(([True], kept[1:] != kept[:-1]))]
    places = (last - (kept & np.uint64(0xFFFFFFFF))).astype(np.int64)
    return Fingerprint((kept >> np.uint64(32)).astype(np.uint32), places)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The winnowed hashes of each text and their places: ``doc_id, n_chars, hashes, places``.

    Null and empty texts have none; repeated rows stay repeated.
    """

    def rows(columns: dict[str, list]) -> dict[str, list]:
        found = [fingerprint(text) for text in columns["text"]]
        return {
            "doc_id": columns["doc_id"],
            "n_chars": [len(text or "") for text in columns["text"]],
            "hashes": [f.hashes for f in found],
            "places": [f.places for f in found],
        }

    docs = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text")
    return map_rows(docs, rows, "doc_id bigint, n_chars bigint, hashes array<bigint>, places array<bigint>")
