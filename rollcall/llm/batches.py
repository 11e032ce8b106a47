"""Helpers for work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are worked on in slices of about this many bytes, so that temporary arrays stay small.
SLICE_BYTES = 1 << 18

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``rows`` to slices of the columns of ``df``, given and returned as lists by column name."""
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    wanted = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                yield pa.RecordBatch.from_pydict(rows(part.to_pydict()), schema=wanted)

    return df.mapInArrow(run, schema)


def sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about :data:`SLICE_BYTES`; a longer row stands alone."""
    if batch.num_rows == 0:
        return
    step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (a bijection, the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, in order.

    Words are runs of characters other than space, tab and line breaks; A-Z count as a-z.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~_SEPARATOR[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    data, inside, starts = data[starts[0]:], inside[starts[0]:], starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int(place[inside].max()) + 1
    weights = mix(np.arange(1, longest + 1, dtype=np.uint64)) | np.uint64(1)
    values = (_LOWER[data] + np.uint64(1)) * weights[np.minimum(place, longest - 1)]
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's contents that is never null and tells null from empty."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name), F.col(name).isNull())])
