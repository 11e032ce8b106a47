"""Phrase mining: word sequences that stand together far more often than chance.

Texts are cut into pieces at ``. , ; : ! ?`` and line breaks; phrases stay within a piece.
A phrase cannot be more frequent than its parts, so the texts are read once for each length.
Each time, only phrases whose parts can all be frequent are counted.  Tasks know these parts by
bitmaps of fixed size.  Where places in a bitmap meet, rare phrases are counted in vain; none is
ever missed.

Words are counted by their text.  Tasks then hand out longer phrases as two numbers: the 64-bit
code of all but the last word, and that of the last word.  A phrase gets its text from these
parts once it has proved frequent, so no text is moved for each task that meets it.  A count is
wrong only if two codes are equal, which is a chance of about one in a thousand for a corpus with a
billion different phrases and ten million frequent ones.

Null texts count as empty, a null language as ``und``.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import md5
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rollcall.llm.batches import mix
from rollcall.llm.storage import stored

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000

#: Words that a task gathers before it hands out their counts.
CHUNK_WORDS = 1 << 21
#: Each bitmap of frequent phrases has two to the power of this many bits (16 MB).
BITMAP_BITS = 27

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes(10 if i in _BREAKS else i + 32 if 65 <= i < 91 else i for i in range(256))


def _may_be(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which of these codes have a place in the bitmap that is marked."""
    places = (codes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _joined(prefixes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Codes of phrases, from those of all words but the last and of the last word."""
    return mix(prefixes * np.uint64(0x9E3779B97F4A7C15) + following)


@F.pandas_udf(LongType())
def _phrase_code(prefix: pd.Series, following: pd.Series) -> pd.Series:
    return pd.Series(_joined(prefix.to_numpy(np.int64).view(np.uint64), following.to_numpy(np.int64).view(np.uint64)).view(np.int64))


class _Numbers(dict):
    """Numbers of the words of one language from 1 on; 0 stands for words left out and for breaks."""

    def __init__(self, lang: str, frequent: np.ndarray | None):
        super().__init__({b".": 0})
        self.lang, self.frequent = lang.encode() + b"\n", frequent
        self.words = [b"."]
        self.gathered: list[np.ndarray] = []

    def __missing__(self, word: bytes) -> int:
        number, place = 0, crc32(self.lang + word) >> (32 - BITMAP_BITS)
        if self.frequent is None or self.frequent[place >> 3] >> (place & 7) & 1:
            number = len(self.words)
            self.words.append(word)
        self[word] = number
        return number

    def add(self, text: bytes) -> int:
        """Gather the words of a text, each piece followed by a break; returns how many numbers that makes."""
        words = text.translate(_TABLE).replace(b"\n", b" . ").split()
        words.append(b".")
        self.gathered.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        return len(words)

    def phrases(self, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words but the last, and of the last word, of each phrase whose parts may be frequent.

        ``bitmaps`` tell of the frequent pairs, triples and so on; the phrases are one word longer than the last of these.
        """
        ids = np.concatenate([*self.gathered, np.zeros(len(bitmaps) + 2, np.int64)])
        # As in `_word_code`.
        codes = np.array([int.from_bytes(md5(self.lang + word).digest()[:8]) >> 4 for word in self.words], np.uint64)[ids]
        within = ids > 0
        places, prefixes = np.flatnonzero(within), codes[within]
        for length, bitmap in enumerate([*bitmaps, None], 1):
            # A phrase consists of two that are one word shorter.
            both = within[places + 1]
            places, prefixes = places[both], prefixes[both]
            following = codes[places + length]
            if bitmap is not None:
                prefixes = _joined(prefixes, following)
                kept = _may_be(bitmap, prefixes)
                places, prefixes = places[kept], prefixes[kept]
                within = np.zeros(len(ids), bool)
                within[places] = True
        return prefixes, following


def _in_chunks(
    docs: DataFrame, bitmaps: list[Broadcast[np.ndarray]], rows: Callable[[str, _Numbers, list[np.ndarray]], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``rows`` to the words that tasks gather of each language; the first bitmap tells of frequent words."""
    bitmaps = list(bitmaps)  # the caller's list grows

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, *longer = [bitmap.value for bitmap in bitmaps] or [None]
        open_: dict[str, _Numbers] = {}
        gathered = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                if lang not in open_:
                    open_[lang] = _Numbers(lang, words)
                gathered += open_[lang].add(text.as_py())
                if gathered >= CHUNK_WORDS:
                    yield from (rows(name, numbers, longer) for name, numbers in open_.items())
                    open_, gathered = {}, 0
        yield from (rows(name, numbers, longer) for name, numbers in open_.items())

    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    return texts.mapInArrow(run, schema)


def _word_counts(lang: str, numbers: _Numbers, _: list[np.ndarray]) -> pa.RecordBatch:
    """Counts of words; the empty word stands for all of them."""
    counts = np.bincount(np.concatenate(numbers.gathered), minlength=len(numbers.words))
    counts[0] = counts[1:].sum()
    words = pa.array([[b"", *numbers.words[1:]]], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang]), "phrase": words, "count": pa.array([counts], pa.list_(pa.int64()))})


def _phrase_counts(_: str, numbers: _Numbers, longer: list[np.ndarray]) -> pa.RecordBatch:
    """Counts of phrases one word longer than those that the last bitmap tells of."""
    prefixes, following = numbers.phrases(longer)
    _, first, counts = np.unique(_joined(prefixes, following), return_index=True, return_counts=True)
    columns = {"before": prefixes[first].view(np.int64), "last": following[first].view(np.int64), "count": counts}
    return pa.RecordBatch.from_pydict({name: pa.array([column], pa.list_(pa.int64())) for name, column in columns.items()})


def _word_code() -> Column:
    digest = F.md5(F.concat_ws("\n", "lang", "phrase").cast("binary"))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _bitmap(places: DataFrame) -> Broadcast[np.ndarray]:
    """The bitmap for all tasks with a bit at each ``place``; at most 2 ** (BITMAP_BITS - 6) rows reach the driver."""
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = places.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), "<i8")
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return places.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, prefix, next, phrase, words, count`` of all phrases with ``min_count`` occurrences.

    An empty phrase of no words counts all words of each language.
    """
    chunks = _in_chunks(docs, [], _word_counts, "lang string, phrase array<string>, count array<bigint>")
    counted = chunks.select("lang", F.inline(F.arrays_zip("phrase", "count"))).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    counted = counted.where((F.col("count") >= min_count) | (F.col("phrase") == ""))
    found = stored(
        counted.select(
            "lang", F.lit("").alias("prefix"), F.col("phrase").alias("next"), "phrase",
            F.when(F.col("phrase") == "", 0).otherwise(1).alias("words"), "count", _word_code().alias("code"),
        ),
        "words",
    )
    words = found.where("words = 1")
    checksum = F.crc32(F.concat_ws("\n", "lang", "phrase").cast("binary"))
    bitmaps = [_bitmap(words.select(F.shiftrightunsigned(checksum, 32 - BITMAP_BITS).alias("place")))]
    shorter, last = words, words.select(F.col("phrase").alias("next"), F.col("code").alias("last"))
    for length in range(2, max_words + 1):
        chunks = _in_chunks(docs, bitmaps, _phrase_counts, "before array<bigint>, last array<bigint>, count array<bigint>")
        counted = chunks.select(F.inline(F.arrays_zip("before", "last", "count"))).groupBy("before", "last").agg(F.sum("count").alias("count"))
        before = shorter.select("lang", F.col("phrase").alias("prefix"), F.col("code").alias("before"))
        named = counted.where(F.col("count") >= min_count).join(before, "before").join(last, "last")
        shorter = stored(
            named.select(
                "lang", "prefix", "next", F.concat_ws(" ", "prefix", "next").alias("phrase"),
                F.lit(length).alias("words"), "count", _phrase_code("before", "last").alias("code"),
            ),
            "phrases",
        )
        found = found.unionByName(shorter)
        if length < max_words:
            bitmaps.append(_bitmap(shorter.select(F.shiftrightunsigned("code", 64 - BITMAP_BITS).alias("place"))))
    return found.drop("code")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the count of the phrase and ``n`` of all words.  A phrase is judged by its
    weakest cut in two, counted ``l`` and ``r`` times on their own: ``score`` is
    ``1000 * a * n / (l * r)``, rounded down.  Left out are phrases that stand within a longer
    one as often as at all.  Ties go to the more frequent phrase, then by text.
    """
    phrases = count_phrases(docs, min_count, max_words)
    longer = phrases.where("words > 2")
    behind = F.concat_ws(" ", F.regexp_replace("prefix", "^[^ ]+ ", ""), "next")
    within = longer.select("lang", F.col("prefix").alias("phrase"), "count").unionByName(
        longer.select("lang", behind.alias("phrase"), "count")
    )
    # The largest element of a phrase's stripe, and its counterpart to the left.
    largest = within.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = phrases.where("words > 1").join(largest, ["lang", "phrase"], "left").where("longer is null or longer < count")

    words = F.split("phrase", " ")
    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), words.alias("all"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("all", 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.expr("slice(all, cut + 1, size(all))"), " ").alias("rest"),
    )
    counts = phrases.where("words > 0").select("lang", "phrase", "count")
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    cuts = cuts.join(phrases.where("words = 0").select("lang", F.col("count").alias("n")), "lang")
    wide = "decimal(19, 0)"
    cuts = cuts.withColumn("score", F.expr(f"(cast(1000 * a as {wide}) * cast(n as {wide})) div (cast(l as {wide}) * cast(r as {wide}))"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("least"))
    weakest = weakest.select("lang", "phrase", "least.*").drop("cut")

    # Ranked in parts first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    leading = weakest.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
