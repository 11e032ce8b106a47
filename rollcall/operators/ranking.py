"""Ranking and report order.

A plain ``row_number()`` over a cohort puts the whole cohort in one task.
Here all rows are sorted into ranges of the full sort key (cohort, SGPA, roll
number), whose sizes Spark balances by a sample, so neither a large cohort nor
an odd roll number makes one task larger than others.  A rank is the place in
the range plus the number of the cohort's rows in the ranges before, which a
table with one row per range and cohort tells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import COHORT, KEY
from ..functions.keys import college
from ..functions.numbers import rounded_ratio
from ..functions.text import is_not_registered
from ..session import cut_lineage

_NEG_INF = float("-inf")


def ordinal(df: DataFrame, partition: list[str], buckets: list[str], bucket_order: list[Column],
            within_order: list[Column], out: str, max_rank: int | None = None) -> DataFrame:
    """1-based position of each row within ``partition`` by (bucket order, within order).

    ``bucket_order`` must sort buckets the way the full order would sort their
    rows.  With ``max_rank`` only buckets that can hold a position up to it are
    ranked, which turns a top-k into a small job.
    """
    counts = df.groupBy(*partition, *buckets).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if max_rank is not None:
        offsets = offsets.where(F.col("_offset") < max_rank)
    joined = df.join(offsets, on=[*partition, *buckets], how="inner")
    inside = Window.partitionBy(*partition, *buckets).orderBy(*within_order)
    ranked = joined.withColumn(out, (F.col("_offset") + F.row_number().over(inside)).cast("long")).drop("_offset")
    if max_rank is not None:
        ranked = ranked.where(F.col(out) <= max_rank)
    return ranked


def rank_by_sgpa(rows: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Add ``rank``: 1..n per cohort by sgpa descending (NULL last), then roll_no.

    ``rows`` needs the cohort columns, ``roll_no`` and a numeric ``sgpa``; all
    other columns pass through.  Ties never share a rank.  The sorted rows are
    materialised once, as their places must not change between two reads.  With
    ``max_rank`` Spark keeps that many rows per cohort and task before the
    shuffle, so no ranges are needed.
    """
    cohort = list(COHORT)
    score = F.coalesce(F.col("sgpa"), F.lit(_NEG_INF))
    if max_rank is not None:
        order = Window.partitionBy(*cohort).orderBy(score.desc(), F.col("roll_no").asc())
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= max_rank)
    order = [*[F.col(c).asc() for c in cohort], F.col("_score").desc(), F.col("roll_no").asc()]
    placed = rows.withColumn("_score", score).repartitionByRange(*order).sortWithinPartitions(*order)
    # The high bits of the id count the ranges, the low ones the rows in a range.
    placed = cut_lineage(placed.drop("_score").withColumn("_at", F.monotonically_increasing_id()))
    range_of = F.shiftright("_at", 33).alias("_range")
    parts = placed.groupBy(*cohort, range_of).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*cohort).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*cohort, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    ranked = placed.withColumn("_range", range_of).join(offsets, on=[*cohort, "_range"], how="inner")
    return ranked.select(*rows.columns, (F.col("_at") + F.col("_offset")).alias("rank"))


def sort_by_sgpa(ranked: DataFrame) -> DataFrame:
    """Report order across cohorts: position 1..N by course_type, semester, then rank.

    Cohort sizes form a small table; their running sum gives each cohort's
    offset, added to the in-cohort rank.
    """
    sizes = ranked.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*[F.col(c).asc() for c in COHORT]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ranked.join(offsets, on=list(COHORT), how="inner")
    return out.select((F.col("_offset") + F.col("rank")).cast("long").alias("position"), *KEY, "sgpa")


def top_ranked(rows: DataFrame, k: int = 3) -> DataFrame:
    """Ranks 1..k per cohort, without NOT REGISTERED stubs (which still use up a rank)."""
    ranked = rank_by_sgpa(rows, max_rank=k)
    return ranked.where(~is_not_registered("result_status"))


def college_toppers(rows: DataFrame, k: int = 3) -> DataFrame:
    """Top k registered students with an SGPA per college within each cohort.

    ``row_number() <= k`` over (cohort, college) is planned as a group limit
    that keeps k rows per group before the shuffle, so a large college costs
    no more than a small one.
    """
    r = rows.where(F.col("sgpa").isNotNull() & ~is_not_registered("result_status"))
    r = r.withColumn("college", college("roll_no"))
    w = Window.partitionBy(*COHORT, "college").orderBy(F.col("sgpa").desc(), F.col("roll_no").asc())
    out = r.withColumn("college_rank", F.row_number().over(w).cast("long")).where(F.col("college_rank") <= k)
    return out.select(*COHORT, "college", "college_rank", "roll_no", "name", "sgpa")


def topper_stability(rows: DataFrame, k: int = 3) -> DataFrame:
    """Per cohort: how many of its top-k students are top-k again in the next semester.

    The next semester is the semester number one higher in the same course
    (integer semesters only).  Only the top-k sets are joined, each ranked with
    bucket pruning, so the join stays small however large the cohorts are.
    """
    def number(c):
        return F.when(F.col(c).rlike(r"^[0-9]+$"), F.col(c).try_cast("long"))

    top = rank_by_sgpa(rows, max_rank=k).where(~is_not_registered("result_status"))
    top = top.select("course_type", "semester", "roll_no", number("semester").alias("_sem"))
    cohorts = rows.select("course_type", F.col("semester").alias("next_semester"),
                          number("semester").alias("_next")).distinct()
    pairs = top.join(cohorts, (top["course_type"] == cohorts["course_type"]) & (cohorts["_next"] == top["_sem"] + 1),
                     "inner").select(top["course_type"], "semester", "next_semester", "roll_no")
    again = top.select("course_type", F.col("semester").alias("next_semester"), "roll_no", F.lit(True).alias("_again"))
    kept = pairs.join(again, on=["course_type", "next_semester", "roll_no"], how="left")
    g = kept.groupBy("course_type", "semester", "next_semester").agg(
        F.count(F.lit(1)).alias("toppers"), F.count_if(F.col("_again").isNotNull()).alias("stayed"),
    )
    return g.withColumn("stayed_pct", rounded_ratio("stayed", "toppers", 2, 100))
