"""rollcall: exam-result capture analytics on Spark.

Turns captured result pages into student records, resolves fetch attempts,
merges new records into a cumulative store without duplicates, and builds
ranked results, cohort summaries, subject analysis and backlog lists for any
number of cohorts at once, in batch and with Structured Streaming.

Subpackages:

* ``functions``  - Column builders (text normalisation, number parsing, key
  formatting, exact rounding, HTML tokenising).
* ``sources``    - declared schemas, table readers and writers.
* ``operators``  - DataFrame -> DataFrame operators.
* ``plans``      - jobs that wire operators to tables: ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming forms of the capture jobs.
"""

COHORT = ("course_type", "semester")
KEY = ("course_type", "semester", "roll_no")

__all__ = ["COHORT", "KEY"]
