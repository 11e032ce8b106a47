"""Benchmark items in documents, also with other numbers, names and units.

Texts are brought to a template form: numbers, names (capitalised words, unless
they are common openings of a sentence) and units after a number become typed
placeholders, other words their lower-case form.  Windows of template tokens are hashed and joined between
documents and benchmark.  A document leaks an item if it has enough of the item's
windows and fills its placeholders consistently: one value of the item always
stands for one value of the document.  Both are asked of each occurrence by itself,
so several versions of an item in one document do not contradict each other, and of
the document as a whole, which finds items whose parts stand apart.

The literal words of windows are joined as well.  Windows of mostly placeholders
match by them alone, so that word-for-word copies of items full of numbers are found.

Before the join, documents drop the windows that no item can have, by a bit
table of fixed size.  Null and empty texts, and items of fewer than
``SHORTEST`` tokens, match nothing; an item shorter than a window is one window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_rows, mix

#: Tokens of a window, and of the shortest item.
WINDOW, SHORTEST = 8, 4
#: Share of an item's windows that a document must have.
COVERAGE = 0.5
#: Values of an item's placeholders over pairs of item and document values: 1 if always replaced alike.
CONSISTENCY = 0.5
#: The bit table has two to this many bits (2 MB).
TABLE_BITS = 24

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec min h hr hrs hour hours minute minutes second seconds "
    "day days week weeks month months year years meter meters metre metres mile miles inch inches foot feet gram grams "
    "kilogram kilograms pound pounds liter liters litre litres dollar dollars cent cents euro euros percent degree degrees"
).split()

#: Words that open a sentence with a capital and are no names.
OPENINGS = (
    "a after all although an and another any are as at because before both but by can compute consider did do does during each "
    "every find first for from given had has have he her here his how however i if in is it its let many more most my next no "
    "not now of on once one only or other our she should since so some suppose that the their then there these they this those "
    "to two was we were what when where which while who whose why will with would you your"
).split()

_OTHER, _LETTER, _DIGIT = 0, 1, 2
_KIND = np.full(256, _LETTER, np.uint8)
_KIND[:128] = [_LETTER if chr(c).isalpha() else _DIGIT if chr(c).isdigit() else _OTHER for c in range(128)]
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n:\"")] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_WEIGHTS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))


def _hash_words(data: np.ndarray, starts: np.ndarray, kind: np.ndarray) -> np.ndarray:
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return mix(np.add.reduceat((_LOWER[data] + np.uint64(1)) * _WEIGHTS[place & 255] * (kind != _OTHER), starts))


def template(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of UTF-8 bytes: template codes (small for placeholders), literal codes, first bytes and ends."""
    kind = _KIND[data]
    cuts = np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1])))
    ends = np.append(cuts[1:], len(data))[kind[cuts] != _OTHER]
    starts = cuts[kind[cuts] != _OTHER]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), starts, ends
    codes = _hash_words(data[starts[0] :], starts - starts[0], kind[starts[0] :])
    digits = kind[starts] == _DIGIT
    # 1,000 and 3.5 are one number.
    joined = np.zeros(len(starts), bool)
    joined[1:] = digits[1:] & digits[:-1] & (starts[1:] - ends[:-1] == 1) & np.isin(data[ends[:-1]], list(b".,"))
    kept = np.flatnonzero(~joined)
    ends = ends[np.append(kept[1:], len(starts)) - 1]
    part = np.arange(len(joined)) - np.repeat(kept, np.diff(np.append(kept, len(joined))))
    literals = np.add.reduceat(codes * _WEIGHTS[part & 255], kept)
    starts, codes, digits = starts[kept], codes[kept], digits[kept]
    sentence = np.concatenate(([0], np.cumsum(_ENDS_SENTENCE[data])))[starts]
    inside = np.concatenate(([False], sentence[1:] == sentence[:-1]))
    second = np.minimum(starts + 1, len(data) - 1)
    codes[_UPPER[data[starts]] & ~_UPPER[data[second]] & (inside | ~np.isin(codes, _OPENING_CODES))] = NAME
    codes[np.isin(codes, _UNIT_CODES) & np.concatenate(([False], digits[:-1]))] = UNIT
    codes[digits] = NUMBER
    return codes, literals, starts, ends


def _codes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return _hash_words(data, np.flatnonzero(np.concatenate(([True], data[:-1] == 32))), _KIND[data])


_UNIT_CODES, _OPENING_CODES = _codes_of(UNITS), _codes_of(OPENINGS)


def _windows(columns: dict[str, list], name: str, lengths: list[int], table: np.ndarray | None) -> dict[str, list]:
    """Windows of all texts at once; only those that ``table`` may have, if given."""
    texts = [(text or "").encode("utf-8", "surrogatepass") + b"\n" for text in columns["text"]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    codes, literals, starts, ends = template(data)
    owner = np.searchsorted(np.cumsum([len(text) for text in texts]), starts, "right")
    tokens = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(tokens) - tokens
    fixed = np.concatenate(([0], np.cumsum(codes > UNIT)))
    out = {key: [] for key in (name, "place", "tokens", "templates", "literal", "window", "slots")}
    for length in lengths:
        count = max(len(codes) - length + 1, 0)
        at = np.arange(count)
        inside = owner[:count] == owner[length - 1 : count + length - 1]
        if table is None:
            inside &= (tokens[owner[:count]] == length) | (length == WINDOW)
        # The template of a window of mostly placeholders says nothing.
        telling = inside & (2 * (fixed[at + length] - fixed[at]) >= length)
        templates = np.bincount(owner[:count][telling], minlength=len(texts))
        for literal, values, good in ((False, codes, telling), (True, literals, inside)):
            hashes = np.full(count, length + WINDOW * literal, np.uint64)
            for i in range(length):
                hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + values[i : count + i]
            hashes = mix(hashes)
            if table is not None:
                slot = hashes >> np.uint64(64 - TABLE_BITS)
                known = table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                good = good & known.astype(bool)
            for i in np.flatnonzero(good).tolist():
                text = owner[i]
                out[name].append(columns[name][text])
                out["place"].append(i - first[text])
                out["tokens"].append(tokens[text])
                out["templates"].append(templates[text])
                out["literal"].append(literal)
                out["window"].append(hashes[i : i + 1].view(np.int64)[0])
                slots = [] if literal else [j for j in range(i, i + length) if codes[j] <= UNIT]
                out["slots"].append([data[starts[j] : ends[j]].tobytes().decode("utf-8", "replace") for j in slots])
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) that contain items (``item_id``, ``text``) of a benchmark.

    One row per document and item: ``doc_id, item_id, coverage, consistency``.
    Repeated rows count once.  Rows without an id take no part.
    """
    spark = docs.sparkSession
    schema = (
        "{} bigint, place bigint, tokens bigint, templates bigint, literal boolean, window bigint, slots array<string>"
    )
    lengths = list(range(SHORTEST, WINDOW + 1))
    items = benchmark.selectExpr("cast(item_id as bigint) as item_id", "text").where("item_id is not null")
    items = map_rows(items, lambda columns: _windows(columns, "item_id", lengths, None), schema.format("item_id"))
    slot = F.shiftrightunsigned("window", 64 - TABLE_BITS)
    bits = items.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("word"))
    # At most 2 ** (TABLE_BITS - 5) rows, whatever the size of the benchmark.
    words = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 5), "<u4")
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(table.view(np.uint8))

    texts = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").where("doc_id is not null")
    found = map_rows(texts, lambda columns: _windows(columns, "doc_id", lengths, shared.value), schema.format("doc_id"))
    found = found.select("doc_id", F.col("place").alias("doc_place"), "window", F.col("slots").alias("values"))
    hits = items.join(found, "window").withColumn("occurrence", F.explode(_occurrences()))
    filled = F.explode_outer(F.arrays_zip("slots", "values"))
    by_occurrence = hits.select(
        "doc_id", "item_id", "occurrence", "place", "tokens", "templates", "literal", filled.alias("slot")
    ).groupBy("doc_id", "item_id", "occurrence")
    # Other values can only show in templates, so these are also counted by themselves.
    of_all = F.count_distinct("place") / F.greatest(F.max("tokens") - (WINDOW - 1), F.lit(1))
    of_templates = F.try_divide(F.count_distinct(F.when(~F.col("literal"), F.col("place"))), F.max("templates"))
    passed = (
        by_occurrence.agg(
            F.greatest(of_all, of_templates).alias("coverage"),
            F.try_divide(F.count_distinct("slot.slots"), F.count_distinct("slot.slots", "slot.values")).alias("consistency"),
        )
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(f"coverage >= {COVERAGE} and consistency >= {CONSISTENCY}")
    )
    best = passed.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "consistency")).alias("best"))
    return best.select("doc_id", "item_id", "best.*")


def _occurrences() -> Column:
    """The occurrences that a hit may belong to, by how far the item is shifted in the document.

    Hits of one shift are a copy without inserted or left out words.  Two rows of
    overlapping bands, each half an item wide, bear with a drift of a quarter of the
    item and keep neighbouring copies apart.  The last is the whole document.
    """
    shift = F.col("doc_place") - F.col("place")
    drift = F.greatest(F.floor(F.col("tokens") / 4), F.lit(1))
    numbers = [shift, F.floor(shift / (2 * drift)), F.floor((shift + drift) / (2 * drift)), F.lit(0)]
    return F.array(*[F.struct(F.lit(i).alias("kind"), n.cast("long").alias("number")) for i, n in enumerate(numbers)])
