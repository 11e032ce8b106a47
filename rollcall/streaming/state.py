"""What the capture streams remember per key, in Spark's keyed state store.

Each step groups a stream by a key, or a small block of keys, and keeps one
state row for it, so a micro-batch reads and writes the state of its own keys
only, however long the stream has been running.  State is part of the stream's
checkpoint: a restart or a replayed batch continues from exactly the state that
the batch started with.  It never expires.

Rows whose key or ``ingest_seq`` is NULL can neither be ordered nor resolved
and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import KEY
from ..operators import outcomes as oc


#: A state row covers the rolls of a run that differ only in so many last characters.
BLOCK_DIGITS = 2


def new_resolutions(attempts: DataFrame, limit: int = oc.MAX_ATTEMPTS) -> DataFrame:
    """The attempt that resolves a run key, emitted once: the first OK or NOT_FOUND among its first ``limit``.

    The state holds the ``ingest_seq`` of attempts so far, at most ``limit`` of
    them for a roll, so a page delivered again in a later batch does not count
    twice.  Once a run key is resolved or out of attempts, only that fact is kept.

    Runs fetch ranges of rolls, and a call of the state function costs far more
    than a row in it, so neighbouring rolls share a state row (see
    :data:`BLOCK_DIGITS`).  That row stays small however long the run is.
    """

    # By value, so that executors need not have this package.
    terminal, columns = tuple(oc.TERMINAL), attempts.columns

    def resolve(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rolls = {roll: (seen, closed) for roll, seen, closed in (state.get[0] if state.exists else [])}
        first = {}  # The batch's earliest new attempts by roll: ingest_seq -> row, None if it resolves nothing
        for frame in frames:
            rows = frame[columns].itertuples(index=False, name=None)
            for roll, seq, outcome, row in zip(frame["roll_no"], frame["ingest_seq"], frame["outcome"], rows):
                seen, closed = rolls.get(roll, ([], False))
                if closed or seq in seen:
                    continue
                new = first.setdefault(roll, {})
                if seq not in new:
                    new[seq] = row if outcome in terminal else None
                    if len(seen) + len(new) > limit:
                        del new[max(new)]
        final = []
        for roll, new in first.items():
            seen = [*rolls.get(roll, ([], False))[0], *new]
            resolving = [seq for seq, row in new.items() if row is not None]
            if resolving:
                final.append(new[min(resolving)])
            closed = bool(resolving) or len(seen) >= limit
            rolls[roll] = [] if closed else seen, closed
        if first:
            state.update(([(roll, seen, closed) for roll, (seen, closed) in rolls.items()],))
        if final:
            yield pd.DataFrame(final, columns=columns)

    block = F.expr(f"left(roll_no, length(roll_no) - {BLOCK_DIGITS})")
    run = [name for name in oc.RUN_KEY if name != "roll_no"]
    return _ordered(attempts, oc.RUN_KEY).withColumn("roll_block", block).groupBy(*run, "roll_block").applyInPandasWithState(
        resolve, attempts.schema, "rolls array<struct<roll_no string, seen array<bigint>, closed boolean>>",
        "append", GroupStateTimeout.NoTimeout)


def first_of_each_key(records: DataFrame) -> DataFrame:
    """Each key's record with the smallest ``ingest_seq``, once; for a query with output mode ``update``.

    Such a query emits every key that a batch touches.  The time of the batch
    that brought the winning record tells new keys from those emitted before;
    Spark keeps that time in the checkpoint, so a replayed batch has the same.
    """
    fields = [c for c in records.columns if c not in KEY]
    rows = _ordered(records, KEY).withColumn("batch_time", F.current_timestamp())
    first = F.min_by(F.struct(*fields, "batch_time"), F.struct("ingest_seq", "batch_time"))
    keys = rows.groupBy(*KEY).agg(first.alias("first")).where(F.col("first.batch_time") == F.current_timestamp())
    return keys.select(*[F.col(c) if c in KEY else F.col("first")[c].alias(c) for c in records.columns])


def _ordered(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return rows.where(" and ".join(f"{name} is not null" for name in (*key, "ingest_seq")))


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB: on disk, and saved to the checkpoint as changes."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
