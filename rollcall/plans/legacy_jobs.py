"""Jobs over exported wide result sheets."""

from __future__ import annotations

from ..operators import reshape as rs
from ..operators import store as st
from ..sources import tables as tb


def grade_unpivot(spark, d):
    """Wide result sheets turned back into one row per line and subject grade."""
    return rs.grade_unpivot(tb.legacy_sheet(spark, d))


def column_widths(spark, d):
    """Display width per exported sheet and column from its longest text."""
    return rs.column_widths(tb.legacy_sheet(spark, d))


def rejected_sheet_lines(spark, d):
    """Sheet lines without a usable roll number (quarantine)."""
    return rs.rejected_sheet_lines(tb.legacy_sheet(spark, d))


def import_legacy_sheet(spark, d, work: str | None = None):
    """The store plus the sheet records of keys it does not hold.

    With ``work``, the new records are appended to the store kept there, and lines without a roll to
    ``quarantine``; that store is returned.
    """
    if work:
        from . import store_updates as su

        work = work.rstrip("/")
        su.seed_store(spark, f"{work}/store", tb.stored_records(spark, d))
        su.import_sheets_into_store(spark, tb.legacy_sheet(spark, d), f"{work}/store", f"{work}/quarantine")
        out = st.current_store(tb.read_store(spark, f"{work}/store"))
    else:
        out = rs.import_legacy(st.current_store(tb.stored_records(spark, d)), tb.legacy_sheet(spark, d))
    return out.select("course_type", "semester", "roll_no", "ingest_seq", "name", "father_name",
                      "result_status", "sgpa", "cgpa", "subjects")
