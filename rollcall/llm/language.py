"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text byte by byte in both directions and gives every
position a probability for each language; a document's probability is their
mean.  It is trained with numpy by backpropagation through time on windows of
labelled documents.

Long texts are cut into lanes that run side by side, each with some bytes of
its neighbours for context, so every byte of every text is labelled in bounded
memory.  Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import map_rows

UNDETERMINED = "und"
#: Units per direction.
UNITS = 8
#: At most this many documents of each language are learned from, chosen by a hash of their ids.
ROWS_PER_LANGUAGE = 400
#: Training: updates, windows per update, bytes of a window, and step size.
UPDATES, WINDOWS, WINDOW = 300, 256, 48
STEP = 0.02
#: Bytes of a lane, and of context on both sides.
LANE, CONTEXT = 256, 16

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


def read(data: np.ndarray, table: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one direction over ``data`` (steps x lanes of bytes); states (steps, units, lanes) and what training needs.

    ``table`` has the input to the update gate, reset gate and candidate for each byte.
    """
    units = table.shape[1] // 3
    state = np.zeros((units, data.shape[1]), np.float32)
    states, steps = np.empty((len(data), *state.shape), np.float32), []
    columns = np.ascontiguousarray(table.T)
    for step, now in enumerate(data):
        given, own = columns.take(now, axis=1), recurrent @ state
        gates = sigmoid(given[: 2 * units] + own[: 2 * units])
        keep, reset = gates[:units], gates[units:]
        candidate = np.tanh(given[2 * units :] + reset * own[2 * units :])
        before, state = state, candidate + keep * (state - candidate)
        states[step] = state
        steps.append((before, keep, reset, candidate, own[2 * units :]))
    return states, steps


def learn_back(data, steps, table, recurrent, d_states) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``table`` and ``recurrent``, from the last step to the first."""
    units = table.shape[1] // 3
    d_table, d_recurrent = np.zeros_like(table), np.zeros_like(recurrent)
    d_state = np.zeros_like(d_states[0])
    for now, (before, keep, reset, candidate, own), d_here in zip(data[::-1], steps[::-1], d_states[::-1], strict=True):
        d_state = d_state + d_here
        d_candidate = d_state * (1 - keep) * (1 - candidate**2)
        d_keep = d_state * (before - candidate) * keep * (1 - keep)
        d_reset = d_candidate * own * reset * (1 - reset)
        d_given = np.concatenate([d_keep, d_reset, d_candidate])
        d_own = np.concatenate([d_keep, d_reset, d_candidate * reset])
        d_recurrent += d_own @ before.T
        for unit, row in enumerate(d_given):
            d_table[:, unit] += np.bincount(now, row, 256)
        d_state = d_state * keep + recurrent.T @ d_own
    return d_table, d_recurrent


def states_of(data: np.ndarray, table: np.ndarray, recurrent: np.ndarray) -> np.ndarray:
    """The states of :func:`read` alone, without new arrays at each step."""
    units, lanes = table.shape[1] // 3, data.shape[1]
    # sigmoid(x) is tanh(x / 2) / 2 + 1 / 2: the halves go into the weights.
    halves = np.repeat(np.float32([0.5, 0.5, 1]), units)
    columns, recurrent = np.ascontiguousarray((table * halves).T), recurrent * halves[:, None]
    states = np.empty((len(data) + 1, units, lanes), np.float32)
    states[0] = 0
    given, own = np.empty((3 * units, lanes), np.float32), np.empty((3 * units, lanes), np.float32)
    gates, keep, reset = given[: 2 * units], given[:units], given[units : 2 * units]
    candidate, own_candidate = given[2 * units :], own[2 * units :]
    for step, now in enumerate(data):
        columns.take(now, axis=1, out=given, mode="clip")
        np.matmul(recurrent, states[step], out=own)
        gates += own[: 2 * units]
        np.tanh(gates, out=gates)
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        own_candidate *= reset
        candidate += own_candidate
        np.tanh(candidate, out=candidate)
        after = np.subtract(states[step], candidate, out=states[step + 1])
        after *= keep
        after += candidate
    return states[1:]


def position_probabilities(ahead: np.ndarray, back: np.ndarray, weights: Weights) -> np.ndarray:
    """Probabilities (steps, languages, lanes) of every position from the states of both directions."""
    scores = weights["out_ahead"] @ ahead
    scores += weights["out_back"] @ back
    scores += weights["out"][:, None]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def learn(texts: list[bytes], labels: np.ndarray, languages: int) -> Weights:
    """Train on random windows of ``texts``, all languages alike."""
    random = np.random.default_rng(7)

    def start(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    weights = {
        "ahead": start(256, 3 * UNITS), "ahead_own": start(3 * UNITS, UNITS),
        "back": start(256, 3 * UNITS), "back_own": start(3 * UNITS, UNITS),
        "out_ahead": start(languages, UNITS), "out_back": start(languages, UNITS), "out": start(languages),
    }
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    members = [np.flatnonzero(labels == language) for language in range(languages)]
    for update in range(1, UPDATES + 1):
        chosen = [random.choice(members[i % languages]) for i in range(WINDOWS)]
        data = np.zeros((WINDOW, WINDOWS), np.uint8)
        for lane, row in enumerate(chosen):
            at = random.integers(0, max(len(texts[row]) - WINDOW, 0) + 1)
            part = np.frombuffer(texts[row][at : at + WINDOW], np.uint8)
            data[: len(part), lane] = part
        ahead, ahead_steps = read(data, weights["ahead"], weights["ahead_own"])
        back, back_steps = read(data[::-1], weights["back"], weights["back_own"])
        back = back[::-1]
        found = position_probabilities(ahead, back, weights)
        found[:, labels[chosen], np.arange(WINDOWS)] -= 1
        found /= WINDOW * WINDOWS / 32
        slopes = {"out": found.sum((0, 2))}
        slopes["out_ahead"] = np.einsum("tkn,tun->ku", found, ahead, optimize=True)
        slopes["out_back"] = np.einsum("tkn,tun->ku", found, back, optimize=True)
        for name, steps, order in (("ahead", ahead_steps, 1), ("back", back_steps, -1)):
            inward = (weights[f"out_{name}"].T @ found)[::order]
            slopes[name], slopes[f"{name}_own"] = learn_back(
                data[::order], steps, weights[name], weights[f"{name}_own"], inward
            )
        for name, slope in slopes.items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            scale = STEP * (1 - update / UPDATES * 0.9) / (1 - 0.9**update) * np.sqrt(1 - 0.99**update)
            weights[name] = (weights[name] - scale * mean[name] / (np.sqrt(square[name]) + 1e-6)).astype(np.float32)
    return weights


def document_probabilities(texts: list[bytes], weights: Weights) -> np.ndarray:
    """Mean probabilities (documents x languages) over all positions of each text; 0 for empty ones."""
    lengths = np.array([len(text) for text in texts])
    lanes = -(-lengths // LANE)
    owner = np.repeat(np.arange(len(texts)), lanes)
    total = np.zeros((len(texts), len(weights["out"])))
    if not len(owner):
        return total
    whole = np.frombuffer(b"".join(texts), np.uint8)
    first = np.cumsum(lengths) - lengths
    begin = (np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE
    for some in np.array_split(np.arange(len(owner)), -(-len(owner) // 2048)):
        at = np.arange(LANE + 2 * CONTEXT)[:, None] - CONTEXT + begin[some]
        inside = (at >= 0) & (at < lengths[owner[some]])
        data = whole[(at + first[owner[some]]).clip(0, len(whole) - 1)].astype(np.intp)
        data[~inside] = 0
        ahead = states_of(data[:-CONTEXT], weights["ahead"], weights["ahead_own"])[CONTEXT:]
        back = states_of(data[: CONTEXT - 1 : -1], weights["back"], weights["back_own"])[CONTEXT:][::-1]
        found = position_probabilities(ahead, back, weights)
        found *= inside[CONTEXT:-CONTEXT, None]
        np.add.at(total, owner[some], found.sum(0).T)
    return total / np.maximum(lengths, 1)[:, None]


def train(docs: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> tuple[list[str], Weights]:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``), at most ``rows`` documents of each.

    Rows without text, language or id are left out.  Without any row there is no language.
    """
    usable = docs.where("doc_id is not null and lang is not null and text is not null and text != ''")
    by_language = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(by_language)).where(f"n <= {rows}")
    # Bounded by ``rows`` for each language.
    chosen = F.broadcast(chosen.select("doc_id", "lang").distinct())
    examples = usable.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"]).repartition(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [row for batch in batches for row in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True)]
        if not seen:
            return
        names = sorted({language for language, _ in seen})
        labels = np.array([names.index(language) for language, _ in seen])
        found = learn([text.encode("utf-8", "replace") for _, text in seen], labels, len(names))
        plain = json.dumps([names, {name: value.tolist() for name, value in found.items()}])
        yield pa.RecordBatch.from_pydict({"model": [plain]})

    ordered = examples.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "lang", "text").select("lang", "text")
    model = ordered.mapInArrow(run, "model string").first()
    if model is None:
        return [], {}
    names, weights = json.loads(model[0])
    return names, {name: np.array(value, np.float32) for name, value in weights.items()}


def identify(docs: DataFrame, names: list[str], weights: Weights) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast((names, weights))

    def rows(columns: dict[str, list]) -> dict[str, list]:
        names, weights = shared.value
        lettered = [bool(names) and any(map(str.isalpha, text or "")) for text in columns["text"]]
        texts = [text.encode("utf-8", "replace") if ok else b"" for text, ok in zip(columns["text"], lettered, strict=True)]
        found = document_probabilities(texts, weights) if names else np.zeros((len(texts), 1))
        return {
            "doc_id": columns["doc_id"],
            "lang_pred": [names[i] if ok else UNDETERMINED for i, ok in zip(found.argmax(1), lettered, strict=True)],
            "score": np.clip(found.max(1), 0, 1),
        }

    docs = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text")
    return map_rows(docs, rows, "doc_id bigint, lang_pred string, score double")
