"""Captured pages stored as HTML files instead of a table.

Layout: ``<root>/course_type=<c>/semester=<s>/run_id=<r>/roll_no=<roll>/<ingest_seq>.html``
(folder names URL-encoded as Spark writes them).  Each file is one attempt;
its modification time stands in for the capture time and there is no alert.
Files are read whole (one row per file) and the key comes from the path, so
nothing is inferred from folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATH_KEY = r"course_type=([^/]*)/semester=([^/]*)/run_id=([^/]*)/roll_no=([^/]*)/([0-9]+)\.html$"


def read_html_folder(spark: SparkSession, root: str) -> DataFrame:
    """Pages of an HTML folder in the captures schema."""
    raw = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.html").text(root))
    path = F.col("_metadata.file_path")

    def part(i):
        return F.url_decode(F.regexp_extract(path, PATH_KEY, i))

    out = raw.select(
        part(5).cast("long").alias("ingest_seq"),
        part(3).cast("long").alias("run_id"),
        F.col("_metadata.file_modification_time").alias("captured_at"),
        part(1).alias("course_type"), part(2).alias("semester"), part(4).alias("roll_no"),
        F.lit(None).cast("string").alias("alert_text"),
        F.col("value").alias("html"),
    )
    return out.where(F.col("ingest_seq").isNotNull())
