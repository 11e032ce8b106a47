"""Jobs that fit models on the store (see :mod:`rollcall.operators.models`)."""

from __future__ import annotations

from ..operators import models as md
from ..operators.store import current_store
from ..sources import tables as tb


def subject_credit_estimate(spark, d):
    """Per cohort and subject: credit weight fitted from grade points and SGPA."""
    return md.subject_credit_estimate(current_store(tb.stored_records(spark, d)), tb.grade_scale(spark, d))


def result_status_model(spark, d):
    """Pass/fail predicted from grades, with held-out accuracy and flags for odd results."""
    return md.result_status_model(current_store(tb.stored_records(spark, d)))
