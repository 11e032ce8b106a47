"""Approximate nearest neighbours by multiprobe p-stable hashing.

Nearness is the inner product.  Vectors are first put on a sphere: one more component
fills each up to the length of the longest, and a query gets 0 there, so that the largest
inner product is also the smallest distance.  Each of several tables then hashes a vector by
random projections, cut into slots of equal width; the slots together name its bucket.

A query does not only look into its own bucket.  A neighbour's slots are a little off with a
probability that follows from how far neighbours are apart, and buckets are visited in
the order of these probabilities until their sum reaches ``TARGET`` in every table.  All
vectors of all visited buckets are compared with the query by exact inner products.

The number of projections follows the number of vectors, and the distance of neighbours is
measured on a sample of at most ``SAMPLE_ROWS`` vectors; every vector is indexed.  Equal vectors
are searched once.  Buckets are dealt over tiles, so a crowded one is shared by many tasks.

Rows take no part if the id or vector is null, if a component is null or not finite, if all are
zero, or if the vector has another length than most.  Rows that share an id count once, with
the smallest vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import mix
from rollcall.llm.storage import stored

TABLES = 4
#: The estimated chance to meet a neighbour in one table.
TARGET = 0.5
#: Slots are this many standard deviations of a projection wide.
WIDTH = 2.0
SAMPLE_ROWS = 4096
#: Vectors that share a bucket on average, and vectors and queries in a tile at most, about.
BUCKET_ROWS, TILE_ROWS = 512, 2048
#: Lists of nearest vectors that are merged at once.
MERGED_LISTS = 256
#: Slots next to a query's own that may hold a neighbour, on either side.
NEAR_SLOTS = 2


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of an array of lists of equal length, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


@dataclass
class Index:
    """Projections and slots of all tables, for vectors up to a length of ``radius``."""

    radius: float
    projections: np.ndarray  # tables x components + 1 x functions
    widths: np.ndarray  # tables x functions
    shifts: np.ndarray
    likeness: float  # cosine between a query and its farthest wanted neighbour on the sphere

    def _slots(self, points: np.ndarray, table: int) -> np.ndarray:
        return points @ self.projections[table] / self.widths[table] + self.shifts[table]

    def _names(self, slots: np.ndarray, table: int) -> np.ndarray:
        names = np.full(slots.shape[:-1], table, np.uint64)
        for column in np.moveaxis(slots, -1, 0):
            names = mix(names * np.uint64(31) + column.astype(np.int64).view(np.uint64))
        return names.view(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        rest = np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(1), 0))
        points = np.column_stack([vectors, rest])
        return np.stack([self._names(np.floor(self._slots(points, t)), t) for t in range(len(self.widths))], 1)

    def probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the buckets that each visits, in all tables."""
        scale = self.radius / np.sqrt((vectors**2).sum(1))
        points = np.column_stack([vectors * scale[:, None], np.zeros(len(vectors))])
        rows, names = [], []
        for table in range(len(self.widths)):
            own, left = self._slots(points, table), np.arange(len(points))
            width = 64
            while len(left):
                slots, chances = self._likeliest(own[left], table, width)
                sums = np.cumsum(chances, 1)
                done = (sums[:, -1] >= TARGET) | (slots.shape[1] < width)
                before = np.column_stack([np.zeros(len(left)), sums[:, :-1]])
                row, probe = np.nonzero((before < TARGET) & done[:, None])
                rows.append(left[row])
                names.append(self._names(slots[row, probe], table))
                left, width = left[~done], width * 8
        return np.concatenate(rows), np.concatenate(names)

    def _likeliest(self, own: np.ndarray, table: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` likeliest buckets of neighbours of each query, best first, and their chances."""
        shift, width = self.shifts[table], self.widths[table]
        centre = (own - shift) * self.likeness + shift
        spread = self.radius * math.sqrt(max(1 - self.likeness**2, 1e-9)) / width
        chances, slots = np.ones((len(own), 1)), np.zeros((len(own), 1, 0))
        for f in range(own.shape[1]):
            near = np.floor(centre[:, f])[:, None] + np.arange(-NEAR_SLOTS, NEAR_SLOTS + 1)
            edges = np.append(near, near[:, -1:] + 1, 1)
            below = _normal((edges - centre[:, f, None]) / spread[f])
            longer = (chances[:, :, None] * np.diff(below)[:, None]).reshape(len(own), -1)
            # The best of all are made from the best so far.
            best = np.argsort(-longer, 1, kind="stable")[:, :most]
            chances = np.take_along_axis(longer, best, 1)
            parent, step = np.divmod(best, near.shape[1])
            slots = np.concatenate(
                [np.take_along_axis(slots, parent[:, :, None], 1), np.take_along_axis(near, step, 1)[:, :, None]], 2
            )
        return slots, chances


def _normal(z: np.ndarray) -> np.ndarray:
    """The standard normal distribution function, to about four digits."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * z + 0.070566 * z**3, -60, 60)))


def fit(sample: np.ndarray, radius: float, rows: int, wanted: int) -> Index:
    """An index for ``rows`` vectors no longer than ``radius``, of which ``sample`` are some."""
    points = np.column_stack([sample, np.sqrt(np.maximum(radius**2 - (sample**2).sum(1), 0))])
    # Slots of two standard deviations halve the vectors about 1.5 times each.
    functions = max(1, round(math.log2(max(rows / BUCKET_ROWS, 2)) / 1.5))
    random = np.random.default_rng(11)
    projections = random.standard_normal((TABLES, points.shape[1], functions))
    spread = (points @ projections).std(1)
    widths = WIDTH * np.where(spread > 1e-9 * radius, spread, radius)
    asked = sample[: 512]
    near = asked @ sample.T / (np.sqrt((asked**2).sum(1))[:, None] * radius)
    near[np.arange(len(asked)), np.arange(len(asked))] = -1
    rank = min(max(1, round(wanted * len(sample) / rows)), len(sample))
    likeness = float(np.clip(np.median(-np.sort(-near, 1)[:, rank - 1]), 0, 0.9999))
    return Index(radius, projections, widths, random.random((TABLES, functions)), likeness)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that take part, one per id."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _placed(distinct: DataFrame, index: Index) -> DataFrame:
    """``bucket, class_id, asks``: the buckets that hold each vector, and those that each query visits."""

    def run(batches):
        for batch in batches:
            ids = batch["class_id"].to_numpy()
            asks = batch["asks"].to_numpy(zero_copy_only=False).astype(bool)
            for start in range(0, len(ids), 1024):
                part = slice(start, start + 1024)
                vectors = _matrix(batch["vector"][part])
                held = index.buckets(vectors)
                rows, names = index.probes(vectors[asks[part]])
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": np.concatenate([held.ravel(), names]),
                        "class_id": np.concatenate([np.repeat(ids[part], held.shape[1]), ids[part][asks[part]][rows]]),
                        "asks": np.arange(held.size + len(names)) >= held.size,
                    }
                )

    return distinct.mapInArrow(run, "bucket bigint, class_id bigint, asks boolean")


def _tile_best(table: pa.Table, wanted: int) -> pa.Table:
    """The ``wanted`` nearest vectors of a tile to each of its queries, ties to the smaller id; and each query itself.

    They come as one list per query, by ``far`` (the score with its sign turned) and id.
    """
    asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
    ids, vectors = table["class_id"].to_numpy(), _matrix(table["vector"])
    queries, others = vectors[asks], vectors[~asks]
    products = queries @ others.T
    few = min(wanted, len(others))
    least = np.partition(products, len(others) - few, 1)[:, len(others) - few]
    # The product of matrices may be off in the last digits; what comes close is computed one by one.
    slack = 1e-12 * np.sqrt((queries**2).sum(1) * (others**2).sum(1).max())
    query, other = np.nonzero(products >= (least - slack)[:, None])
    query = np.concatenate([query, np.arange(len(queries))])
    near = np.concatenate([others[other], queries])
    near_ids = np.concatenate([ids[~asks][other], ids[asks]])
    scores = (queries[query] * near).sum(1)
    order = np.lexsort((near_ids, -scores, query))
    query, near_ids, scores = query[order], near_ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = place < wanted + 1
    ends = np.append(np.flatnonzero(np.diff(query[kept], prepend=-1)), int(kept.sum()))
    best = pa.StructArray.from_arrays([pa.array(-scores[kept]), pa.array(near_ids[kept])], ["far", "near"])
    same = {name: table[name][: len(queries)] for name in ("bucket", "j")}
    return pa.table({"query": ids[asks], **same, "best": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), best)})


def nearest(vectors: DataFrame, asks, wanted: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``wanted`` nearest rows found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``asks`` is a condition on ``vec_id`` that marks queries.
    A row is no neighbour of itself.  ``score`` is the inner product in double precision; ties go
    to the smaller ``vec_id``.
    """
    rows = stored(usable(vectors).withColumn("asks", asks), "vectors")
    distinct = rows.groupBy("vector").agg(F.min("vec_id").alias("class_id"), F.bool_or("asks").alias("asks"))
    distinct = stored(distinct, "distinct")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    radius, count = distinct.agg(F.max(length), F.count("*")).first()
    if not count:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score")
    sample = distinct.orderBy(F.xxhash64("class_id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    index = fit(_matrix(sample["vector"]), radius, count, wanted)

    placed = stored(_placed(distinct, index), "buckets")
    sizes = placed.groupBy("bucket").agg(F.count_if("asks").alias("queries"), F.count_if(~F.col("asks")).alias("held"))
    parts = sizes.where("queries > 0 and held > 0").select(
        "bucket", *(F.ceil(F.col(c) / TILE_ROWS).cast("int").alias(c) for c in ("queries", "held"))
    )
    # Queries are dealt over the rows of a grid of tiles and vectors over its columns; each meets every other once.
    part = F.pmod(F.xxhash64("class_id"), F.when(F.col("asks"), F.col("queries")).otherwise(F.col("held"))).cast("int")
    across = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("held")).otherwise(F.col("queries")) - 1))
    tiles = placed.join(parts, "bucket").select("bucket", "class_id", "asks", part.alias("own"), across.alias("other"))
    tiles = tiles.select(
        "bucket", "class_id", "asks",
        F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("i"),
        F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("j"),
    )
    tiles = tiles.join(distinct.select("class_id", "vector"), "class_id")
    found = tiles.groupBy("bucket", "i", "j").applyInArrow(
        lambda table: _tile_best(table, wanted),
        "query bigint, bucket bigint, j int, best array<struct<far: double, near: bigint>>",
    )
    merged = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))), 1, wanted + 1).alias("best")
    # First within a bucket, as a crowded one has many tiles.
    found = found.groupBy("query", "bucket", F.floor(F.col("j") / MERGED_LISTS)).agg(merged)
    best = found.groupBy("query").agg(merged).select("query", F.inline("best"))
    best = best.select("query", "near", (-F.col("far")).alias("score"))

    # From distinct vectors back to rows: of equal vectors, only the smallest ids can be among the nearest.
    members = rows.join(distinct.select("vector", "class_id"), "vector").select("vec_id", "asks", "class_id")
    members = stored(members, "members")
    smallest = _leading(members.select("vec_id", "class_id", F.lit(0.0).alias("score")), "class_id", "vec_id", wanted + 1)
    named = best.join(smallest.select(F.col("class_id").alias("near"), "vec_id"), "near").select("query", "vec_id", "score")
    named = _leading(named, "query", "vec_id", wanted + 1)
    answers = members.where("asks").select(F.col("vec_id").alias("query_id"), F.col("class_id").alias("query"))
    answers = answers.join(named, "query").where("query_id != vec_id")
    return _leading(answers, "query_id", "vec_id", wanted).select("query_id", "rank", "vec_id", "score")


def _leading(rows: DataFrame, key: str, tie: str, most: int) -> DataFrame:
    """The ``most`` rows of each ``key`` with the highest ``score``, ties to the smaller ``tie``, with their ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
