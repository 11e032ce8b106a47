"""A quality classifier: logistic regression on hashed word n-grams.

Words, runs of punctuation and the form of each word (its letters' case and
length, and whether it repeats an earlier word) are hashed alone and in pairs into a
fixed number of features.  The weights are learned by follow-the-regularised-leader
updates, one document after the other, which leaves most of them zero; a score
is the dot product of a document's few features with the weights.

Null and empty texts have no features but the constant one; they get its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_rows, mix

#: Features are hashed into two to this many places.
BITS = 18
#: At most this many labelled documents are learned from, chosen by a hash of their ids.
TRAINING_ROWS = 6000
PASSES = 3
#: Step size, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

SPACE, WORD, MARK = 0, 1, 2
_KIND = np.full(256, WORD, np.uint8)
_KIND[:128] = [SPACE if chr(c).isspace() else WORD if chr(c).isalnum() else MARK for c in range(128)]
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's features and their values, scaled to length one."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero((kind != SPACE) & (kind != np.concatenate(([SPACE], kind[:-1]))))
    grams = [np.zeros(1, np.uint64)]
    if len(starts):
        kind, data = kind[starts[0] :], data[starts[0] :]
        starts = starts - starts[0]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        values = (data.astype(np.uint64) + np.uint64(1)) * _WEIGHTS[place & 63] * (kind != SPACE)
        words = mix(np.add.reduceat(values, starts))
        lengths = np.add.reduceat((kind != SPACE).astype(np.int64), starts)
        capitals = np.add.reduceat(_UPPER[data].astype(np.int64), starts)
        # A word equal to one of the two before it (a mark may stand between) is a repetition.
        again = np.zeros(len(words), np.int64)
        for back in (1, 2):
            again[back:] |= words[back:] == words[:-back]
        form = np.where(kind[starts] == MARK, 100 + lengths.clip(max=4), np.log2(lengths).astype(np.int64))
        form = form + 1000 * (capitals > 0) + 1000 * (capitals > 1) + 10_000 * again
        for values in (words, mix(form.astype(np.uint64))):
            grams += [values, mix(values[:-1] * np.uint64(3) + values[1:])]
    hashed = np.concatenate(grams) >> np.uint64(64 - BITS)
    places, counts = np.unique(hashed, return_counts=True)
    return places.astype(np.int64), counts / np.sqrt((counts**2).sum())


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights from examples ``(places, values, label)`` by follow-the-regularised-leader."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(places) -> np.ndarray:
        shrunk = np.sign(z[places]) * L1 - z[places]
        return np.where(np.abs(z[places]) > L1, shrunk / ((BETA + np.sqrt(n[places])) / ALPHA + L2), 0.0)

    for _ in range(PASSES):
        for places, values, label in examples:
            w = weights(places)
            gradient = (probability(w @ values) - label) * values
            squared = gradient**2
            z[places] += gradient - (np.sqrt(n[places] + squared) - np.sqrt(n[places])) / ALPHA * w
            n[places] += squared
    return weights(slice(None)).astype(np.float32)


def probability(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts of ``docs``.

    Learning goes from document to document, so it runs in one task, on at most
    ``rows`` documents.  Without any label all weights are zero and every score is 0.5.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    # Bounded by ``rows``.
    chosen = F.broadcast(chosen.orderBy(*order).limit(rows))
    examples = docs.select("doc_id", "text").join(chosen, "doc_id").repartition(1).sortWithinPartitions(*order, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen.append((*features(text.as_py()), label.as_py()))
        yield pa.RecordBatch.from_pydict({"weights": [learn(seen).tobytes()]})

    found = examples.select("text", F.col("label").cast("int").alias("label")).mapInArrow(run, "weights binary").first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros(1 << BITS, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rows(columns: dict[str, list]) -> dict[str, list]:
        found = [features(text) for text in columns["text"]]
        return {"doc_id": columns["doc_id"], "score": [probability(shared.value[p] @ v) for p, v in found]}

    docs = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text")
    return map_rows(docs, rows, "doc_id bigint, score double")


def keep_good(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a score of at least 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (features(text) for text in batch["text"].to_pylist())
            yield batch.filter(pa.array([probability(shared.value[p] @ v) >= 0.5 for p, v in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
