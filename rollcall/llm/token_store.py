"""Token ids of a corpus in grammar-compressed shards.

Documents are encoded in ascending ``doc_id`` order and cut into shards.  In
each shard, id pairs that occur often are replaced by new symbols again and
again (Re-Pair); the shard keeps the rules and the number of ids that each
symbol stands for, so any run of ids can be decoded without the rest.

A shard is one row of a Parquet table:

=================  ==========================================================
``part, shard``    position: order by part, then by shard
``start``          ids of the same part before this shard
``n_tokens``       ids in the shard
``doc_ids``        documents, in order
``doc_tokens``     ids of each document, with its end id
``doc_symbols``    symbols of each document
``rules``          two symbols (unsigned 16-bit) per rule; rule ``i`` is symbol ``first_rule + i``
``rule_lengths``   ids that each rule stands for (unsigned 32-bit)
``symbols``        the documents' symbols (unsigned 16-bit)
=================  ==========================================================

Null and empty texts give a document of one id, the end id.  Documents without
a ``doc_id`` come first, repeated rows stay repeated, an empty table gives no
shard.  A document never spans two shards, however long it is.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm import tokens
from rollcall.llm.batches import sliced

#: A shard is closed once it holds this many ids.
SHARD_TOKENS = 1 << 20
#: Symbols from here on are rules; ids lie below.
FIRST_RULE = 50_257
#: Symbols are 16 bits wide, which bounds the rules of a shard.
MAX_RULES = (1 << 16) - FIRST_RULE
#: A pair must occur this often to be worth a rule.
MIN_COUNT = 8

SCHEMA = (
    "part int, shard int, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "doc_symbols array<bigint>, rules binary, rule_lengths binary, symbols binary"
)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one shard, until no pair is frequent or all rules are given out.

    Each pass replaces many pairs, and later passes build on earlier rules.
    ``ends`` marks the last id of each document; no rule reaches over it.
    Returns symbols, their ``ends`` and the rules as rows of two symbols.
    """
    symbols, rules = ids.astype(np.uint32), np.empty((0, 2), np.uint32)
    # Places whose pair may be frequent; a pair that is not can only become so by a new symbol.
    live = ~ends
    while True:
        places = np.flatnonzero(live)
        pairs = (symbols[places] << np.uint32(16)) | symbols[places + 1]
        slots = (pairs * np.uint32(2654435761)) >> np.uint32(14)
        often = np.bincount(slots, minlength=1 << 18)[slots] >= MIN_COUNT
        live[places[~often]] = False
        places, pairs = places[often], pairs[often]
        frequent = _frequent(pairs, MAX_RULES - len(rules))
        if not len(frequent):
            break
        rank = np.full(len(symbols), len(frequent), np.int32)
        rank[places] = _ranks(pairs, frequent)
        chosen = _without_overlap(rank, len(frequent))
        # A pair may lose most of its places to others; it then waits for a later pass.
        # The most frequent one keeps at least half of its places, so every pass adds a rule.
        used = np.bincount(rank[chosen], minlength=len(frequent)) >= MIN_COUNT // 2
        chosen = chosen[used[rank[chosen]]]
        number = np.cumsum(used) - 1 + FIRST_RULE + len(rules)
        rules = np.concatenate([rules, np.stack([frequent >> np.uint32(16), frequent & np.uint32(0xFFFF)], 1)[used]])
        symbols[chosen] = number[rank[chosen]]
        ends[chosen] = ends[chosen + 1]
        live[chosen], live[chosen - 1] = ~ends[chosen], ~ends[chosen - 1]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, ends, live = symbols[keep], ends[keep], live[keep]
    return symbols, ends, rules


def _frequent(pairs: np.ndarray, most: int) -> np.ndarray:
    """The most frequent pairs, in descending order of their counts."""
    if most <= 0 or not len(pairs):
        return pairs[:0]
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    often = np.flatnonzero(counts >= MIN_COUNT)
    found = ordered[starts[often]]
    # Equal counts in scrambled order: in that of the ids, a repeated passage of rising ids would yield one pair a pass.
    order = np.argsort((counts[often].astype(np.uint64) << np.uint64(32)) | (found * np.uint32(2654435761)))[::-1]
    # Half of the free rules at a time, so that later passes can pair the new symbols.
    return found[order[: (most + 1) // 2]]


def _ranks(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each pair in ``frequent``, or its length if absent."""
    # Of pairs that share a place in the table the most frequent counts; the others wait for a later pass.
    shift, factor = np.uint32(14), np.uint32(2654435761)
    table = np.full(1 << 18, len(frequent), np.int32)
    table[(frequent[::-1] * factor) >> shift] = np.arange(len(frequent) - 1, -1, -1)
    rank = table[(pairs * factor) >> shift]
    known = np.append(frequent, np.uint32(0))
    rank[known[rank] != pairs] = len(frequent)
    return rank


def _without_overlap(rank: np.ndarray, none: int) -> np.ndarray:
    """Places to replace: the more frequent of two that overlap, every second of a run of one pair."""
    wins = rank < none
    wins[:-1] &= rank[:-1] <= rank[1:]
    wins[1:] &= rank[1:] <= rank[:-1]
    places = np.flatnonzero(wins)
    # Neighbours both win only inside a run of one pair.
    number = np.arange(len(places))
    starts = np.ones(len(places), bool)
    starts[1:] = np.diff(places) != 1
    return places[(number - np.maximum.accumulate(np.where(starts, number, 0))) % 2 == 0]


def expansions(rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all symbols, end to end, and the place where each symbol's ids start."""
    ids = array("I", range(FIRST_RULE))
    starts = list(range(FIRST_RULE + 1))
    for left, right in rules.tolist():
        ids += ids[starts[left] : starts[left + 1]] + ids[starts[right] : starts[right + 1]]
        starts.append(len(ids))
    return np.array(ids, np.uint32), np.array(starts, np.int64)


def decode(symbols: np.ndarray, expanded: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    ids, starts = expanded
    begin, lengths = starts[symbols], np.diff(starts)[symbols]
    before = np.cumsum(lengths) - lengths
    return ids[np.repeat(begin - before, lengths) + np.arange(int(lengths.sum()))]


def _shard_row(part: int, shard: int, start: int, doc_ids: list, encoded: list[np.ndarray]) -> dict:
    ids = np.concatenate(encoded)
    ends = np.zeros(len(ids), bool)
    lengths = np.array([len(x) for x in encoded])
    ends[np.cumsum(lengths) - 1] = True
    symbols, ends, rules = compress(ids, ends)
    rule_lengths: list[int] = []
    for pair in rules.tolist():
        rule_lengths.append(sum(1 if s < FIRST_RULE else rule_lengths[s - FIRST_RULE] for s in pair))
    return {
        "part": part, "shard": shard, "start": start, "n_tokens": len(ids), "doc_ids": doc_ids,
        "doc_tokens": lengths, "doc_symbols": np.diff(np.flatnonzero(ends), prepend=-1),
        "rules": rules.astype(np.uint16).tobytes(), "rule_lengths": np.array(rule_lengths, np.uint32).tobytes(),
        "symbols": symbols.astype(np.uint16).tobytes(),
    }


def write_token_store(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the shards to ``path``."""
    from pyspark import TaskContext
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    wanted = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, start, size = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, encoded = [], []
        for batch in batches:
            for rows in sliced(batch):
                for doc_id, text in zip(*rows.to_pydict().values(), strict=True):
                    doc_ids.append(doc_id)
                    encoded.append(tokens.document_ids(tokenizer, text))
                    size += len(encoded[-1])
                    if size >= SHARD_TOKENS:
                        yield pa.RecordBatch.from_pylist([_shard_row(part, shard, start, doc_ids, encoded)], wanted)
                        shard, start, size, doc_ids, encoded = shard + 1, start + size, 0, [], []
        if encoded:
            yield pa.RecordBatch.from_pylist([_shard_row(part, shard, start, doc_ids, encoded)], wanted)

    # The hash splits a doc_id that many rows share.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(shards, SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    return _with_starts(spark, path, "doc_id bigint, start bigint, ids array<bigint>", lambda ids: ids)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store to ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit)."""
    import zlib

    table = _with_starts(spark, path, "doc_id bigint, start bigint, digest array<bigint>", lambda ids: [len(ids), zlib.crc32(ids.astype("<u4").tobytes())])
    return table.select("doc_id", "start", F.col("digest")[0].alias("n_tokens"), F.col("digest")[1].alias("ids_crc32"))


def _with_starts(spark: SparkSession, path: str, schema: str, result) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    wanted = to_arrow_schema(StructType.fromDDL(schema))
    shards = spark.read.schema(SCHEMA).parquet(path)
    # One row per part: as many as the write had tasks.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                expanded = expansions(np.frombuffer(shard["rules"].as_py(), np.uint16).reshape(-1, 2))
                symbols = np.frombuffer(shard["symbols"].as_py(), np.uint16)
                lengths = np.array(shard["doc_tokens"].as_py())
                starts = np.cumsum(lengths) - lengths + shard["start"].as_py() + shard["before"].as_py()
                ids = decode(symbols, expanded)
                found = [result(part) for part in np.split(ids, np.cumsum(lengths)[:-1])]
                yield pa.RecordBatch.from_arrays([shard["doc_ids"].values, pa.array(starts), pa.array(found, wanted.field(2).type)], schema=wanted)

    return shards.join(before, "part").mapInArrow(documents, schema)


def decode_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard (a row as a dict), decoding only the symbols that cover them."""
    rules = np.frombuffer(shard["rules"], np.uint16).reshape(-1, 2)
    lengths = np.concatenate([np.ones(FIRST_RULE, np.int64), np.frombuffer(shard["rule_lengths"], np.uint32)])
    symbols = np.frombuffer(shard["symbols"], np.uint16)
    ends = np.cumsum(lengths[symbols])
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    covering = symbols[first : last + 1]
    found: list[int] = []
    stack = covering[::-1].tolist()
    while stack:
        symbol = stack.pop()
        if symbol < FIRST_RULE:
            found.append(symbol)
        else:
            left, right = rules[symbol - FIRST_RULE].tolist()
            stack += [right, left]
    begin = int(ends[first] - lengths[symbols[first]]) if len(covering) else start
    return np.array(found[start - begin : stop - begin], np.uint32)
