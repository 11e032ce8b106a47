"""Declared schemas of every table the jobs read or write.

Reading with a declared schema keeps cohort columns as text even when a table
is partitioned by them, and makes a missing column fail loudly instead of
being inferred differently file by file.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

CAPTURES = T.StructType([
    T.StructField("ingest_seq", L),
    T.StructField("run_id", L),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("course_type", S),
    T.StructField("semester", S),
    T.StructField("roll_no", S),
    T.StructField("alert_text", S),
    T.StructField("html", S),
])

RUN_REQUESTS = T.StructType([
    T.StructField("run_id", L),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("course_type", S),
    T.StructField("semester", S),
    T.StructField("start_roll", S),
    T.StructField("end_roll", S),
    T.StructField("threads", T.IntegerType()),
    T.StructField("headless", T.BooleanType()),
])

SUBJECTS = T.MapType(S, S)

RECORDS = T.StructType([
    T.StructField("ingest_seq", L),
    T.StructField("course_type", S),
    T.StructField("semester", S),
    T.StructField("roll_no", S),
    T.StructField("name", S),
    T.StructField("father_name", S),
    T.StructField("result_status", S),
    T.StructField("sgpa", S),
    T.StructField("cgpa", S),
    T.StructField("subjects", SUBJECTS),
])

SKIP_LOG = T.StructType([
    T.StructField("entry_id", L),
    T.StructField("run_id", L),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("course_type", S),
    T.StructField("semester", S),
    T.StructField("roll_no", S),
    T.StructField("reason", S),
])

GRADE_SCALE = T.StructType([
    T.StructField("grade", S),
    T.StructField("points", L),
])

PROGRAMS = T.StructType([
    T.StructField("course_type", S),
    T.StructField("endpoint", S),
    T.StructField("label", S),
])

# The fixed leading columns of an exported wide result sheet; every other
# column is a subject.
LEGACY_BASE = ("sheet_id", "course_type", "semester", "sheet_rank", "roll_no", "name", "result", "sgpa", "cgpa")

ARCHIVED_GRADES = T.StructType([
    T.StructField("grade_id", L),
    T.StructField("course_type", S),
    T.StructField("semester", S),
    T.StructField("roll_no", S),
    T.StructField("subject", S),
    T.StructField("grade", S),
])

TABLES = {
    "archived_grades": ARCHIVED_GRADES,
    "captures": CAPTURES,
    "run_requests": RUN_REQUESTS,
    "stored_records": RECORDS,
    "skip_log": SKIP_LOG,
    "grade_scale": GRADE_SCALE,
    "programs": PROGRAMS,
}
