"""Learned estimates over the store.

* :func:`subject_credit_estimate` fits SGPA as a weighted sum of grade points
  (no intercept).  Spark sums the products of each cohort's subjects over all
  students; each cohort then solves one small system of its own.  A cohort's
  weights are its subjects' credit shares.
* :func:`result_status_model` fits a logistic regression of pass/fail status
  on grade-token counts, scores every student and flags results whose status
  disagrees confidently with their grades.  Students are split into training
  and held-out sets by a hash of their key, and the held-out accuracy is
  reported with every row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import COHORT, KEY
from ..functions.numbers import safe_float
from ..functions.text import is_not_registered, normalize_token, status_class
from ..session import cut_lineage
from .analytics import canonical_code, grade_items, with_scale_points
from .extract import GRADE_TOKENS


def subject_credit_estimate(store: DataFrame, scale: DataFrame) -> DataFrame:
    """Per cohort and canonical subject code: the fitted SGPA weight and its share of the cohort's credits.

    Students count when their SGPA is a number from 0 to 10 and a grade carries
    points.  A subject whose grades all carry 0 points has weight 0.
    """
    base = store.where(~is_not_registered("result_status")).withColumn("_sgpa", safe_float("sgpa"))
    base = base.where(F.col("_sgpa").between(0, 10))
    items = base.select(*KEY, "_sgpa", F.explode("subjects").alias("subject", "grade"))
    items = with_scale_points(items.withColumn("grade", normalize_token("grade")), scale).where("points is not null")
    # Spellings of one paper (CS701, CS-701, cs 701) share one credit weight.
    term = F.struct(canonical_code(F.col("subject")).alias("subject"), F.col("points").cast("double").alias("value"))
    # The SGPA is the term without a subject.
    response = F.struct(F.lit(None).cast("string").alias("subject"), F.first("_sgpa").alias("value"))
    students = items.groupBy(*KEY).agg(F.concat(F.collect_list(term), F.array(response)).alias("terms"))
    # A student has few papers; their products are summed before the shuffle.
    products = students.select(*COHORT, "terms", F.explode("terms").alias("a")).select(
        *COHORT, "a", F.explode("terms").alias("b")
    )
    sums = products.groupBy(*COHORT, F.col("a.subject").alias("a"), F.col("b.subject").alias("b")).agg(
        F.sum(F.col("a.value") * F.col("b.value")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    return sums.groupBy(*COHORT).applyInPandas(
        _cohort_weights,
        "course_type string, semester string, subject string, students long, weight double, "
        "credit_share_pct double, cohort_rmse double, cohort_students long",
    )


def _cohort_weights(sums: pd.DataFrame) -> pd.DataFrame:
    """Solve one cohort's least squares from its sums of products (one row per pair of subjects)."""
    response = sums[sums["b"].isna()]
    of_subject = response[response["a"].notna()].sort_values("a")
    squares = response[response["a"].isna()].iloc[0]
    names = of_subject["a"].to_numpy()
    pairs = sums[sums["a"].notna() & sums["b"].notna()]
    matrix = np.zeros((len(names), len(names)))
    matrix[np.searchsorted(names, pairs["a"]), np.searchsorted(names, pairs["b"])] = pairs["total"]
    target = of_subject["total"].to_numpy()
    weights = np.linalg.lstsq(matrix, target, rcond=1e-10)[0]
    error = max(squares["total"] - 2 * weights @ target + weights @ matrix @ weights, 0) / squares["n"]
    total = weights.sum()
    return pd.DataFrame({
        "course_type": sums["course_type"].iloc[0], "semester": sums["semester"].iloc[0], "subject": names,
        "students": of_subject["n"].to_numpy(), "weight": weights,
        "credit_share_pct": np.round(100 * weights / total, 2) if total else None,
        "cohort_rmse": np.sqrt(error), "cohort_students": squares["n"],
    })


HELD_OUT_BUCKETS = 5
CONFIDENT = 0.9


def result_status_model(store: DataFrame) -> DataFrame:
    """Pass/fail status predicted from grade counts, with held-out accuracy and flags."""
    rows = store.where(~is_not_registered("result_status")).withColumn("status_class", status_class("result_status"))
    grades = grade_items(rows).where(F.col("grade").isin(*GRADE_TOKENS))
    toks = grades.groupBy(*KEY).agg(F.collect_list("grade").alias("_grades"))
    data = rows.select(*KEY, "status_class").join(toks, on=list(KEY), how="left")
    data = data.withColumn("_grades", F.coalesce("_grades", F.array().cast("array<string>")))
    cv = CountVectorizerModel.from_vocabulary(list(GRADE_TOKENS), inputCol="_grades", outputCol="features")
    feats = cv.transform(data)
    feats = feats.withColumn("label", F.when(F.col("status_class") == "pass", 1.0).when(F.col("status_class") == "fail", 0.0))
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(HELD_OUT_BUCKETS))
    feats = cut_lineage(feats.withColumn("split", F.when(bucket == 0, "held_out").otherwise("train")))
    train = feats.where(F.col("label").isNotNull() & (F.col("split") == "train"))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01).fit(train)
    scored = model.transform(feats).withColumn("p_pass", vector_to_array("probability")[1])
    scored = scored.withColumn("predicted_class", F.when(F.col("prediction") == 1.0, "pass").otherwise("fail"))
    held = scored.where(F.col("label").isNotNull() & (F.col("split") == "held_out"))
    accuracy = held.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).scalar()
    confident = (F.col("p_pass") >= CONFIDENT) | (F.col("p_pass") <= 1 - CONFIDENT)
    flagged = F.col("label").isNotNull() & (F.col("prediction") != F.col("label")) & confident
    return scored.select(
        *KEY, "status_class", "predicted_class", F.round("p_pass", 6).alias("p_pass"), "split",
        flagged.alias("inconsistent"), accuracy.alias("held_out_accuracy"),
    )
