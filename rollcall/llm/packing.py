"""Packing of documents into training sequences of a fixed number of tokens.

Only the numbers of pieces by length reach the planner, at most one number per
length up to the capacity, whatever the size of the corpus.  The plan is made by
linear grouping: long pieces are ordered by length and cut into groups of
equal cardinality, each rounded up to its longest length; for these few sizes,
good fillings of a sequence are sought and used as often as the counts allow;
the real lengths then take the place of the rounded ones, and short pieces go
to the sequences with the least room that still holds them.  Spark numbers
the pieces of each length and hands each its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm import tokens
from rollcall.llm.batches import map_rows
from rollcall.llm.storage import stored

#: Tokens of a sequence.
CAPACITY = 2048
#: Pieces up to this share of the capacity are short: they fill what the long ones leave.
SHORT_SHARE = 1 / 3
#: Groups of long pieces.
GROUPS = 400
#: Pieces of one length are numbered in runs of about this many.
RUN_ROWS = 20_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Cut the ids of each document (null text: only the end id) into pieces of at most ``capacity``.

    Only longer documents are cut; all pieces but the first then have full
    length.  ``keep_ids`` adds the ids themselves.
    """

    def rows(columns: dict[str, list]) -> dict[str, list]:
        out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids)}
        for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
            ids = tokens.document_ids(tokenizer, text)
            cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                values = [doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].astype("<u4").tobytes())]
                for name, value in zip(out, [*values, ids[start:stop]], strict=False):
                    out[name].append(value)
        return out

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), rows, PIECES + ", ids array<bigint>" * keep_ids)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Fillings of a sequence (lengths in order), each with the number of sequences that use it.

    ``counts`` has the number of pieces by length.  Every piece is placed.
    """
    short = {length: n for length, n in counts.items() if length <= capacity * SHORT_SHARE}
    long = {length: n for length, n in counts.items() if length not in short}
    return _add_short(_fill_with_long(long, capacity), short, capacity)


def _groups(counts: dict[int, int]) -> dict[int, list[list[int]]]:
    """Real lengths and their counts in groups of about equal cardinality, by the longest length of each."""
    share, seen, groups, number = max(sum(counts.values()) / GROUPS, 1), 0, {}, -1
    for length in sorted(counts, reverse=True):
        if seen // share != number:
            number, longest = seen // share, length
        groups.setdefault(longest, []).append([length, counts[length]])
        seen += counts[length]
    return groups


def _fill_with_long(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Plan with rounded lengths, then put the real lengths in their place."""
    groups, found = _groups(counts), []
    left = {size: sum(n for _, n in runs) for size, runs in groups.items()}
    while left:
        largest = max(left)
        left[largest] -= 1
        filling = [largest, *_fullest(left, capacity - largest)]
        left[largest] += 1
        times = min(left[size] // n for size, n in Counter(filling).items())
        for size in filling:
            left[size] -= times
        left = {size: n for size, n in left.items() if n}
        columns = [_take(groups[size], times) for size in filling]
        while columns[0]:
            n = min(column[-1][1] for column in columns)
            found.append((tuple(column[-1][0] for column in columns), n))
            for column in columns:
                column[-1][1] -= n
                if not column[-1][1]:
                    column.pop()
    return found


def _fullest(left: dict[int, int], room: int) -> list[int]:
    """The available sizes that fill ``room`` best (subset sums kept as the bits of an integer)."""
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for size, n in sorted(left.items(), reverse=True):
        for _ in range(min(n, room // size)):
            steps.append((size, sums))
            sums |= (sums << size) & mask
    total, chosen = sums.bit_length() - 1, []
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(size)
            total -= size
    return chosen


def _take(runs: list[list[int]], times: int) -> list[list[int]]:
    """Remove ``times`` pieces from the end of a group's runs of equal length."""
    taken = []
    while times:
        length, n = runs[-1]
        some = min(n, times)
        taken.append([length, some])
        runs[-1][1] -= some
        times -= some
        if not runs[-1][1]:
            runs.pop()
    return taken


def _add_short(found: list, short: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit: longest first, each to the sequences with the least room that still holds it."""
    by_room: dict[int, list] = {}
    rooms: list[int] = []

    def add(pattern: tuple[int, ...], room: int, times: int) -> None:
        if times:
            if room not in by_room:
                by_room[room] = []
                insort(rooms, room)
            by_room[room].append((pattern, times))

    for pattern, times in found:
        add(pattern, capacity - sum(pattern), times)
    for length in sorted(short, reverse=True):
        left = short[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                pattern, room, times = (), capacity, left
            else:
                room = rooms[at]
                pattern, times = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            each = min(room // length, left)
            some = min(times, left // each)
            add(pattern + (length,) * each, room - each * length, some)
            if pattern:
                add(pattern, room, times - some)
            left -= some * each
    return [x for room in rooms for x in by_room[room]]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and the columns of
    :data:`PIECES`; further columns stay.  It is read several times, so hand
    over a written table.  An empty table gives no rows.
    """
    spark = pieces.sparkSession
    # At most one row per length up to the capacity.
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    slots, sequence = [], 0
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, times, sequence, offset))
            offset += length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    # The place of a piece is its number among all pieces ordered by length.
    first = np.cumsum(table[:, 1]) - table[:, 1]
    shared = spark.sparkContext.broadcast((first, table[:, 2], table[:, 3]))

    lengths = sorted(counts)
    before = np.cumsum([0, *(counts[n] for n in lengths)]).tolist()
    runs = spark.createDataFrame(
        [(n, -(-counts[n] // RUN_ROWS), b) for n, b in zip(lengths, before, strict=False)],
        "length bigint, runs bigint, before bigint",
    )
    order = ["doc_id", "piece", "ids_crc32"]
    in_runs = pieces.join(F.broadcast(runs), "length").withColumn("run", F.pmod(F.xxhash64(*order), "runs"))
    sizes = in_runs.groupBy("length", "run").count()
    by_run = Window.partitionBy("length").orderBy("run")
    firsts = sizes.select("length", "run", (F.sum("count").over(by_run) - F.col("count")).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("length", "run").orderBy(*order)) - 1
    numbered = in_runs.withColumn("number", number).join(firsts, ["length", "run"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("before") + F.col("earlier"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(number: pd.Series) -> pd.DataFrame:
        first, sequence, offset = shared.value
        slot = np.searchsorted(first, number, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[slot] + number - first[slot], "offset": offset[slot]})

    return numbered.withColumn("place", placed("number")).select(
        *pieces.columns, "place.sequence_id", "place.offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and pack them; see :func:`token_pieces` and :func:`pack`."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, keep_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces with their ``ids``: ``sequence_id``, ``ids``, ``doc_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
