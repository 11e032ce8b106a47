"""Near-duplicate documents by MinHash.

A document is the set of its distinct word shingles; two are linked if their
sets' similarity (shared over all) reaches a threshold.  The steps:

1. Each set gives the minima of many universal hash functions, cut into bands.
   Equal sets count once from here on, named by a digest.
2. Documents that agree in a band form a bucket.  Each bucket names a hub: the
   member with most bucket partners, usually the text the others were made from.
3. Every member is compared with its hubs on full sets.  Those linked to a hub are
   connected through it and need no comparison among themselves.
4. The others (strays) are compared with all members of the hub's buckets, in
   tiles of bounded size, so that no link that matters is lost and no group of
   pairs is written out.
5. Links become components by alternating large-star and small-star steps.

No bucket is capped.  With the standard bands a pair at the threshold of 0.8 shares
no bucket with a probability below 1 in 100,000.

Documents without words have an empty set and are linked with nothing; so are
rows without a ``doc_id``.  Rows that repeat a ``doc_id`` are judged each by its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_rows, mix, row_key, word_hashes
from rollcall.llm.storage import stored

BANDS, ROWS = 26, 4
#: Percent of all shingles of two documents that linked ones share.
THRESHOLD = 80
#: Strays, and members they are compared with, in a tile: about this many shingles each.
TILE_SHINGLES = 2_000_000

_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole sequence if it is shorter."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(runs)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the minima of universal hashes (multiply, add, keep the high bits)."""
    minima = np.full(BANDS * ROWS, (1 << 64) - 1, np.uint64)
    for start in range(0, len(shingles), 2048):
        hashed = shingles[start : start + 2048, None] * _FACTORS + _SHIFTS
        minima = np.minimum(minima, hashed.min(0))
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in (minima >> np.uint64(32)).reshape(BANDS, ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _digest(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(shingles * np.uint64(3)).sum(dtype=np.uint64).view(np.int64))


def _sketches(docs: DataFrame, words: int, keys: bool) -> DataFrame:
    """``doc_id, n_shingles, digest`` (equal for equal sets) and ``bands``; ``row_key`` too if wanted."""

    def rows(columns: dict[str, list]) -> dict[str, list]:
        sets = [shingle_set(text, words) for text in columns["text"]]
        return {
            **{name: values for name, values in columns.items() if name != "text"},
            "n_shingles": [len(s) for s in sets],
            "digest": [_digest(s) for s in sets],
            "bands": [band_keys(s) if len(s) else [] for s in sets],
        }

    key = [row_key("doc_id", "text").alias("row_key")] if keys else []
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *key)
    schema = "doc_id bigint, n_shingles bigint, digest bigint, bands array<bigint>"
    return map_rows(docs, rows, schema + (", row_key bigint" if keys else ""))


def _hubs(sets: DataFrame) -> DataFrame:
    """Distinct ``hub, member`` (digests) of all buckets with several sets."""
    keys = sets.select(F.col("digest").alias("member"), F.explode("bands").alias("band"))
    sizes = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(keys.join(sizes, "band"), "buckets")
    partners = buckets.groupBy("member").agg(F.sum("size").alias("partners"))
    hubs = buckets.join(partners, "member").groupBy("band").agg(F.max_by("member", F.struct("partners", "member")).alias("hub"))
    return buckets.join(hubs, "band").select("hub", "member").where("hub != member").distinct()


def _shingles(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``digest`` and ``shingles`` of the sets that the documents ``wanted`` have."""

    def rows(columns: dict[str, list]) -> dict[str, list]:
        sets = [shingle_set(text, words) for text in columns["text"]]
        return {"digest": [_digest(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]}

    chosen = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").join(wanted.select("doc_id"), "doc_id", "left_semi")
    found = map_rows(chosen.select("text"), rows, "digest bigint, shingles array<bigint>")
    return found.join(wanted.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])


def _links(docs: DataFrame, sets: DataFrame, words: int, threshold: int) -> DataFrame:
    """Links ``a, b`` (digests), confirmed on full sets, that connect all that is connected."""
    pairs = stored(_hubs(sets), "hubs")
    compare = pairs.select(F.explode(F.array("hub", "member")).alias("digest")).distinct()
    wanted = sets.select("digest", F.col("first_doc").alias("doc_id")).join(compare, "digest")
    shingles = stored(_shingles(docs, wanted, words), "shingles")
    members = shingles.select(F.col("digest").alias("member"), F.col("shingles").alias("member_set"))
    hubs = shingles.select(F.col("digest").alias("hub"), F.col("shingles").alias("hub_set"))
    compared = pairs.join(members, "member").join(hubs, "hub").select(
        "hub",
        "member",
        F.size("member_set").cast("long").alias("size"),
        F.size(F.array_intersect("hub_set", "member_set")).alias("shared"),
        (F.size("hub_set") + F.size("member_set")).alias("both"),
    )
    union = F.col("both") - F.col("shared")
    compared = compared.select(
        "hub", "member", "size", (100 * F.col("shared") >= threshold * union).alias("linked"), (1 - F.col("shared") / union).alias("distance")
    )
    compared = stored(compared, "compared")
    direct = compared.where("linked").select(F.col("hub").alias("a"), F.col("member").alias("b"))
    return direct.unionByName(_stray_links(compared, members, threshold)).distinct()


def _stray_links(compared: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links of members that are not linked to their hub, found tile by tile."""
    strays = compared.where("not linked").groupBy("hub").agg(
        F.sum("size").alias("stray_size"), F.min("distance").alias("nearest")
    )
    # By the triangle inequality, a member nearer to the hub than this is out of every stray's reach.
    reach = 1 - threshold / 100 + 1e-9
    members = compared.join(strays, "hub").where(~F.col("linked") | (F.col("distance") >= F.col("nearest") - reach))
    sizes = members.groupBy("hub").agg(F.sum("size").alias("all_size"), F.count("*").alias("n")).where("n > 1")
    members = (
        members.join(sizes, "hub")
        .withColumn("rows", F.ceil(F.col("stray_size") / TILE_SHINGLES).cast("int"))
        .withColumn("columns", F.ceil(F.col("all_size") / TILE_SHINGLES).cast("int"))
        .withColumn("i", F.pmod(F.xxhash64("member"), "rows").cast("int"))
        .withColumn("j", F.pmod(F.xxhash64("member"), "columns").cast("int"))
    )
    # A stray seeks along its row of tiles; every member is there to be found along its column.
    seeking = F.expr("transform(sequence(0, columns - 1), x -> struct(i as i, x as j, true as seeks))")
    found = F.expr("transform(sequence(0, rows - 1), x -> struct(x as i, j as j, false as seeks))")
    tile = F.explode(F.when(F.col("linked"), found).otherwise(F.concat(seeking, found)))
    tiles = members.select("hub", "member", "linked", tile.alias("tile")).select("hub", "member", "linked", "tile.*")
    return tiles.join(sets, "member").groupBy("hub", "i", "j").applyInArrow(
        lambda table: _tile_links(table, threshold), "a bigint, b bigint"
    )


def _tile_links(table: pa.Table, threshold: int) -> pa.Table:
    """Links from the seeking to the other sets of a tile: one to the hub's linked members, and no circles."""
    members, linked = table["member"].to_numpy(), table["linked"].to_numpy()
    sets = table["member_set"].combine_chunks()
    codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    sizes = sets.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    seeks = table["seeks"].to_numpy()
    sought = np.flatnonzero(~seeks)
    sought_codes = codes[np.repeat(~seeks, sizes)]
    starts = np.cumsum(sizes[sought]) - sizes[sought]
    mark = np.zeros(len(codes) and int(codes.max()) + 1, np.int32)
    root: dict[int, int] = {}

    def top(node: int) -> int:
        while root.get(node, node) != node:
            node = root[node]
        return node

    links = []
    for row in np.flatnonzero(seeks) if len(sought) else []:
        own = codes[ends[row] - sizes[row] : ends[row]]
        mark[own] = 1
        shared = np.add.reduceat(mark[sought_codes], starts)
        mark[own] = 0
        close = sought[100 * shared >= threshold * (sizes[row] + sizes[sought] - shared)]
        # The hub's linked members are one component already: the hub's own, named -1 here.
        for other in [*close[linked[close]][:1], *close[~linked[close]]]:
            a, b = top(int(members[row])), top(-1 if linked[other] else int(members[other]))
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((members[row], members[other]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a, b``: ``node`` and ``label``, the smallest node it is connected with.

    Large-star and small-star steps take turns until nothing changes.  Nodes
    that are their own label have no row.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "small-star")
    return links.select(F.col("a").alias("node"), F.col("b").alias("label"))


def find_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: int = THRESHOLD, keys: bool = False
) -> DataFrame:
    """Each document with its component: ``doc_id, n_shingles, component_id, kept``.

    ``words`` is the length of a shingle and ``threshold`` the percent of all
    shingles that linked documents share.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, ``kept`` marks that document.  Documents
    without words stand alone; rows without ``doc_id`` are kept and have no component.

    With ``keys``, two columns tell rows apart that share a ``doc_id``: ``row_key``
    (:func:`~rollcall.llm.batches.row_key` of ``doc_id`` and ``text``) and
    ``group``, equal for the rows of one component.
    """
    sketches = stored(_sketches(docs, words, keys), "sketches")
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    sets = usable.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.min_by("bands", "doc_id").alias("bands"))
    labels = components(_links(docs, sets, words, threshold))
    first = sets.select("digest", "first_doc").join(labels.withColumnRenamed("node", "digest"), "digest", "left")
    first = first.withColumn("label", F.coalesce("label", "digest"))
    smallest = first.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    named = first.join(smallest, "label").select("digest", "component_id", *(["label"] if keys else []))
    joined = sketches.drop("bands").join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    # Texts without words share a digest but no group.
    group = F.when(F.col("n_shingles") > 0, F.coalesce("label", "row_key")).otherwise(F.col("row_key")) if keys else None
    more = ["row_key", group.alias("group")] if keys else []
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), *more).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
