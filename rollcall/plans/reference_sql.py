"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the tables registered as views under
their own names (``stored_records``, ``run_requests``, ``legacy_sheet``,
``captures``, ``grade_scale``, ``programs``).  They are written independently
of the Spark code and used by the tests to check the jobs' results; queries
that depend on parsing pages have no SQL form here and are tested against
hand-worked pages instead.
"""

from __future__ import annotations

# Unicode white space (the characters Python's str.isspace accepts).
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(e: str) -> str:
    return f"upper({_strip(e)})"


def _sf(e: str) -> str:
    s = _strip(e)
    return (f"(CASE WHEN regexp_full_match({s}, '{_NUM}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def _units(e: str) -> str:
    return f"(CASE WHEN abs({_sf(e)}) < 1e9 THEN CAST(TRY_CAST({_strip(e)} AS DECIMAL(38,8)) * 100000000 AS HUGEINT) END)"


def _ratio(num: str, den: str, places: int = 2, mult: int = 1) -> str:
    n = f"(abs(CAST({num} AS HUGEINT)) * {mult * 10 ** places})"
    d = f"abs(CAST({den} AS HUGEINT))"
    q = f"({n} // {d})"
    r = f"({n} % {d})"
    bump = f"(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    sign = f"(CASE WHEN (CAST({num} AS HUGEINT) < 0) <> (CAST({den} AS HUGEINT) < 0) THEN -1.0 ELSE 1.0 END)"
    return f"(CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL ELSE {sign} * CAST({q} + {bump} AS DOUBLE) / {10.0 ** places} END)"


def _mean(text: str) -> str:
    small = f"sum({_units(text)})"
    n = f"count({_sf(text)})"
    nbig = f"count(CASE WHEN {_sf(text)} IS NOT NULL AND {_units(text)} IS NULL THEN 1 END)"
    big = f"coalesce(sum(CASE WHEN {_units(text)} IS NULL THEN {_sf(text)} END), 0)"
    exact = _ratio(f"coalesce({small}, 0)", f"({n} * 100000000)")
    approx = f"round_even((CAST(coalesce({small}, 0) AS DOUBLE) / 1e8 + {big}) / {n}, 2)"
    return f"(CASE WHEN {n} = 0 THEN NULL WHEN {nbig} = 0 THEN {exact} ELSE {approx} END)"


_VALID = f"""valid AS (
  SELECT ingest_seq, course_type, semester, {_strip('roll_no')} AS roll_no, name, father_name,
         result_status, sgpa, cgpa, subjects
  FROM stored_records
  WHERE {_strip('roll_no')} <> '' AND lower({_strip('roll_no')}) <> 'nan')"""

_STORE = f"""WITH {_VALID},
store AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY course_type, semester, roll_no ORDER BY ingest_seq) = 1)"""

_ITEMS = f"""items AS (
  SELECT course_type, semester, roll_no, result_status, e.key AS subject, {_norm('e.value')} AS grade
  FROM (SELECT *, unnest(map_entries(subjects)) AS e FROM store))"""

_RANKED = f"""ranked AS (
  SELECT course_type, semester, roll_no, name, result_status, subjects,
         {_sf('sgpa')} AS sgpa, {_sf('cgpa')} AS cgpa,
         row_number() OVER (PARTITION BY course_type, semester
                            ORDER BY {_sf('sgpa')} DESC NULLS LAST, roll_no) AS rank
  FROM store)"""

_FAILED_LIST = (f"list_sort(list_transform(list_filter(map_entries(coalesce(subjects, MAP {{}})), "
                f"lambda e: {_norm('e.value')} = 'F'), lambda e: e.key))")
_STATUS = f"coalesce({_norm('result_status')}, '')"

VALID_RECORDS_SQL = f"""WITH {_VALID} SELECT * FROM valid"""

SAFE_FLOAT_SQL = f"""SELECT ingest_seq, {_sf('sgpa')} AS sgpa, {_sf('cgpa')} AS cgpa FROM stored_records"""

RESULT_PROJECTION_SQL = f"""WITH {_VALID}
SELECT ingest_seq, course_type, semester, roll_no, name, result_status,
       {_sf('sgpa')} AS sgpa, {_sf('cgpa')} AS cgpa FROM valid"""

DONE_KEYS_SQL = f"""WITH {_VALID} SELECT DISTINCT course_type, semester, roll_no FROM valid"""

RESULTS_SCAN_SQL = """SELECT ingest_seq, course_type, semester, roll_no, name, father_name, result_status,
       sgpa, cgpa, subjects FROM stored_records"""

RANK_BY_SGPA_SQL = f"""{_STORE}, {_RANKED}
SELECT course_type, semester, roll_no, rank, name, result_status, sgpa, cgpa FROM ranked"""

BUILD_REPORT_SQL = f"""{_STORE}, {_RANKED}
SELECT course_type, semester, roll_no, rank, name, result_status, sgpa, cgpa,
       coalesce(subjects, MAP {{}}) AS subjects FROM ranked"""

SORT_BY_SGPA_SQL = f"""{_STORE}
SELECT row_number() OVER (ORDER BY course_type, semester, {_sf('sgpa')} DESC NULLS LAST, roll_no) AS position,
       course_type, semester, roll_no, {_sf('sgpa')} AS sgpa FROM store"""

TOP_RANKED_SQL = f"""{_STORE}, {_RANKED}
SELECT course_type, semester, roll_no, rank, name, sgpa FROM ranked
WHERE rank <= 3 AND {_STATUS} <> 'NOT REGISTERED'"""

COLLEGE_TOPPERS_SQL = f"""{_STORE}, t AS (
  SELECT course_type, semester, substr(roll_no, 1, 4) AS college, roll_no, name, {_sf('sgpa')} AS sgpa
  FROM store WHERE {_sf('sgpa')} IS NOT NULL AND {_STATUS} <> 'NOT REGISTERED')
SELECT * FROM (
  SELECT course_type, semester, college,
         row_number() OVER (PARTITION BY course_type, semester, college ORDER BY sgpa DESC, roll_no) AS college_rank,
         roll_no, name, sgpa FROM t) WHERE college_rank <= 3"""

_PASS = f"({_STATUS} LIKE '%PASS%' OR {_STATUS} LIKE '%CLEAR%')"
_FAIL_STATUS = f"({_STATUS} LIKE '%FAIL%' OR {_STATUS} = 'F')"

BATCH_SUMMARY_SQL = f"""{_STORE}
SELECT course_type, semester, count(*) AS total,
       count(CASE WHEN {_PASS} THEN 1 END) AS passed,
       count(*) - count(CASE WHEN {_PASS} THEN 1 END) AS failed,
       {_ratio(f"count(CASE WHEN {_PASS} THEN 1 END)", "count(*)", 2, 100)} AS pass_pct,
       {_mean('sgpa')} AS avg_sgpa
FROM store GROUP BY course_type, semester"""

AVG_SGPA_SQL = f"""{_STORE}
SELECT course_type, semester, count({_sf('sgpa')}) AS n_sgpa, {_mean('sgpa')} AS avg_sgpa
FROM store GROUP BY course_type, semester"""

_SUBJECT_COUNTS = """count(CASE WHEN grade IS NOT NULL AND grade <> '' THEN 1 END)"""
_SUBJECT_FAILED = """count(CASE WHEN grade = 'F' THEN 1 END)"""

SUBJECT_PASS_FAIL_SQL = f"""{_STORE}, {_ITEMS}
SELECT course_type, semester, subject, {_SUBJECT_COUNTS} AS appeared,
       {_SUBJECT_COUNTS} - {_SUBJECT_FAILED} AS passed, {_SUBJECT_FAILED} AS failed,
       coalesce({_ratio(f"{_SUBJECT_COUNTS} - {_SUBJECT_FAILED}", _SUBJECT_COUNTS, 2, 100)}, 0.0) AS pass_pct,
       {_SUBJECT_FAILED} > 0 AS has_failures
FROM items GROUP BY course_type, semester, subject"""

GRADE_POINTS_SQL = f"""{_STORE}, {_ITEMS}
SELECT i.course_type, i.semester, i.roll_no, i.subject, i.grade, CAST(g.points AS BIGINT) AS points
FROM items i LEFT JOIN grade_scale g ON i.grade = g.grade"""

SUBJECT_AVG_POINTS_SQL = f"""{_STORE}, {_ITEMS}, p AS (
  SELECT i.course_type, i.semester, i.subject, g.points FROM items i LEFT JOIN grade_scale g ON i.grade = g.grade)
SELECT course_type, semester, subject, count(points) AS graded,
       {_ratio('sum(points)', 'count(points)', 2)} AS avg_points
FROM p GROUP BY course_type, semester, subject"""

FAILED_SUBJECTS_SQL = f"""{_STORE}
SELECT course_type, semester, roll_no, CAST(len({_FAILED_LIST}) AS BIGINT) AS n_failed,
       array_to_string({_FAILED_LIST}, ', ') AS failed_subjects FROM store"""

BACKLOG_LIST_SQL = f"""{_STORE}, {_RANKED}
SELECT course_type, semester, roll_no, rank, name, result_status, sgpa, cgpa,
       array_to_string({_FAILED_LIST}, ', ') AS failed_subjects
FROM ranked WHERE {_FAIL_STATUS} OR len({_FAILED_LIST}) > 0"""

STATUS_CLASS_SQL = f"""{_STORE}
SELECT course_type, semester, roll_no,
       CASE WHEN {_STATUS} = 'NOT REGISTERED' THEN 'not_registered'
            WHEN {_FAIL_STATUS} THEN 'fail' WHEN {_PASS} THEN 'pass' ELSE 'other' END AS status_class
FROM store"""

GRADE_CLASS_SQL = f"""{_STORE}, {_ITEMS}
SELECT course_type, semester, roll_no, subject,
       CASE WHEN grade = 'F' THEN 'fail' WHEN grade IS NOT NULL AND grade <> '' THEN 'ok' ELSE 'none' END AS grade_class
FROM items WHERE coalesce({_norm('result_status')}, '') <> 'NOT REGISTERED'"""

GRADE_DISTRIBUTION_SQL = f"""{_STORE}, {_ITEMS}, g AS (
  SELECT course_type, semester, subject, grade, count(*) AS students FROM items
  WHERE grade IS NOT NULL AND grade <> '' GROUP BY ALL)
SELECT course_type, semester, subject, grade, students,
       {_ratio('students', 'sum(students) OVER (PARTITION BY course_type, semester, subject)', 2, 100)} AS share
FROM g"""

COLLEGE_PASS_RATES_SQL = f"""{_STORE}, c AS (
  SELECT course_type, semester, substr(roll_no, 1, 4) AS college, count(*) AS total,
         count(CASE WHEN {_PASS} THEN 1 END) AS passed,
         {_ratio(f"count(CASE WHEN {_PASS} THEN 1 END)", "count(*)", 2, 100)} AS pass_pct,
         {_mean('sgpa')} AS avg_sgpa
  FROM store GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (PARTITION BY course_type, semester ORDER BY pass_pct DESC, total DESC, college) AS cohort_rank
FROM c"""

COHORT_DASHBOARD_SQL = f"""{_STORE}, {_ITEMS}, s AS (
  SELECT course_type, semester, subject, {_SUBJECT_FAILED} AS failed,
         coalesce({_ratio(f"{_SUBJECT_COUNTS} - {_SUBJECT_FAILED}", _SUBJECT_COUNTS, 2, 100)}, 0.0) AS pass_pct
  FROM items GROUP BY 1, 2, 3),
h AS (
  SELECT course_type, semester, subject AS hardest_subject FROM s WHERE failed > 0
  QUALIFY row_number() OVER (PARTITION BY course_type, semester ORDER BY failed DESC, pass_pct, subject) = 1),
c AS (
  SELECT course_type, semester, count(*) AS total, count(CASE WHEN {_PASS} THEN 1 END) AS passed,
         {_ratio(f"count(CASE WHEN {_PASS} THEN 1 END)", "count(*)", 2, 100)} AS pass_pct,
         count(CASE WHEN {_FAIL_STATUS} OR len({_FAILED_LIST}) > 0 THEN 1 END) AS backlog,
         max({_sf('sgpa')}) AS top_sgpa,
         count(CASE WHEN {_STATUS} = 'NOT REGISTERED' THEN 1 END) AS not_registered
  FROM store GROUP BY 1, 2)
SELECT c.course_type, c.semester, total, passed, pass_pct, backlog, hardest_subject, top_sgpa, not_registered
FROM c LEFT JOIN h USING (course_type, semester)"""

SUBJECT_DIFFICULTY_SQL = f"""{_STORE}, {_ITEMS}, s AS (
  SELECT course_type, semester, subject, {_SUBJECT_COUNTS} AS appeared, {_SUBJECT_FAILED} AS failed
  FROM items GROUP BY 1, 2, 3)
SELECT course_type, semester, subject, appeared, failed, {_ratio('failed', 'appeared', 2, 100)} AS fail_pct,
       row_number() OVER (ORDER BY CAST(failed AS DOUBLE) / appeared DESC, appeared DESC, course_type, semester, subject)
         AS difficulty_rank
FROM s WHERE appeared >= 10"""

STUDENT_SEMESTER_HISTORY_SQL = f"""{_STORE}, h AS (
  SELECT course_type, roll_no, semester, sgpa AS sgpa_text,
         CASE WHEN regexp_full_match({_strip('semester')}, '[+-]?[0-9]+') THEN TRY_CAST({_strip('semester')} AS BIGINT) END AS sem_no,
         count(*) OVER (PARTITION BY course_type, roll_no) AS n_semesters
  FROM store),
p AS (
  SELECT a.*, b.semester AS prev_semester, b.sgpa_text AS prev_text,
         row_number() OVER (PARTITION BY a.course_type, a.roll_no, a.semester
                            ORDER BY b.sem_no DESC NULLS LAST, b.semester DESC NULLS LAST) AS rn
  FROM h a LEFT JOIN h b ON a.course_type = b.course_type AND a.roll_no = b.roll_no AND b.sem_no < a.sem_no)
SELECT course_type, roll_no, semester, {_sf('sgpa_text')} AS sgpa, prev_semester, {_sf('prev_text')} AS prev_sgpa,
       CASE WHEN {_units('sgpa_text')} IS NOT NULL AND {_units('prev_text')} IS NOT NULL
            THEN {_ratio(f"{_units('sgpa_text')} - {_units('prev_text')}", '100000000')}
            ELSE round_even({_sf('sgpa_text')} - {_sf('prev_text')}, 2) END AS sgpa_change,
       n_semesters
FROM p WHERE rn = 1"""

SUBJECT_BACKLOG_ROSTER_SQL = f"""{_STORE}, {_ITEMS}
SELECT course_type, semester, subject, count(*) AS n_students, list_sort(list(roll_no)) AS rolls
FROM items WHERE grade = 'F' GROUP BY 1, 2, 3"""

STATUS_VOCABULARY_SQL = f"""{_STORE}
SELECT course_type, semester, {_norm('result_status')} AS status, count(*) AS students,
       count(DISTINCT result_status) AS spellings
FROM store GROUP BY 1, 2, 3"""

GPA_VALIDATION_SQL = f"""WITH {_VALID}, f AS (
  SELECT ingest_seq, course_type, semester, roll_no, result_status, 'sgpa' AS field, sgpa AS raw FROM valid
  UNION ALL
  SELECT ingest_seq, course_type, semester, roll_no, result_status, 'cgpa', cgpa FROM valid),
i AS (
  SELECT *, CASE WHEN coalesce({_strip('raw')}, '') = '' AND {_STATUS} <> 'NOT REGISTERED' THEN 'missing'
                 WHEN coalesce({_strip('raw')}, '') <> '' AND {_sf('raw')} IS NULL THEN 'unreadable'
                 WHEN {_sf('raw')} < 0 OR {_sf('raw')} > 10 THEN 'out_of_range' END AS issue
  FROM f)
SELECT ingest_seq, course_type, semester, roll_no, field, raw, issue FROM i WHERE issue IS NOT NULL"""

SUBJECT_CODE_VARIANTS_SQL = f"""{_STORE}, c AS (
  SELECT course_type, semester, roll_no, unnest(map_keys(subjects)) AS code FROM store),
k AS (SELECT *, regexp_replace(upper(code), '{_WS}|[.\\-]', '', 'g') AS canonical FROM c)
SELECT course_type, semester, canonical, list_sort(list(DISTINCT code)) AS variants,
       count(DISTINCT roll_no) AS students
FROM k GROUP BY 1, 2, 3 HAVING count(DISTINCT code) >= 2"""


def _differs(expr: str) -> str:
    return f"(count(DISTINCT {expr}) > 1 OR (count({expr}) > 0 AND count({expr}) < count(*)))"


_SUBJ_TEXT = "CAST(list_sort(map_entries(subjects)) AS VARCHAR)"

STORE_CONFLICTS_SQL = f"""WITH {_VALID}
SELECT course_type, semester, roll_no, count(*) AS n_rows, min(ingest_seq) AS kept_seq,
       list_filter([
         CASE WHEN {_differs('name')} THEN 'name' END,
         CASE WHEN {_differs('father_name')} THEN 'father_name' END,
         CASE WHEN {_differs('result_status')} THEN 'result_status' END,
         CASE WHEN {_differs('sgpa')} THEN 'sgpa' END,
         CASE WHEN {_differs('cgpa')} THEN 'cgpa' END,
         CASE WHEN {_differs(_SUBJ_TEXT)} THEN 'subjects' END], lambda x: x IS NOT NULL) AS differing
FROM valid GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

SUBJECT_CATALOG_SQL = f"""{_STORE}, c AS (SELECT DISTINCT course_type, semester, unnest(map_keys(subjects)) AS subject FROM store)
SELECT course_type, semester, subject,
       row_number() OVER (PARTITION BY course_type, semester ORDER BY subject) AS position FROM c"""

REPORT_LABELS_SQL = f"""{_STORE}, s AS (
  SELECT course_type, semester,
         {_ratio(f"count(CASE WHEN {_PASS} THEN 1 END)", "count(*)", 2, 100)} AS pass_pct
  FROM store GROUP BY 1, 2)
SELECT course_type, semester, course_type || ' — Semester ' || semester || ' Result Analysis' AS title,
       CAST(pass_pct AS VARCHAR) || CASE WHEN contains(CAST(pass_pct AS VARCHAR), '.') THEN '' ELSE '.0' END || '%'
         AS pass_pct_text
FROM s"""

_RANGES = f"""r AS (
  SELECT run_id, course_type, semester, threads, {_strip('start_roll')} AS s, {_strip('end_roll')} AS e FROM run_requests),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '.*[A-Za-z][0-9]+') AND regexp_full_match(e, '.*[A-Za-z][0-9]+') THEN 'prefixed'
         WHEN regexp_full_match(s, '[+-]?[0-9]+') AND regexp_full_match(e, '[+-]?[0-9]+') THEN 'plain' END AS kind,
    regexp_extract(s, '^(.*[A-Za-z])([0-9]+)$', 1) AS prefix,
    length(regexp_extract(s, '^(.*[A-Za-z])([0-9]+)$', 2)) AS width
  FROM r),
b AS (
  SELECT *,
    TRY_CAST(CASE kind WHEN 'prefixed' THEN regexp_extract(s, '^(.*[A-Za-z])([0-9]+)$', 2) ELSE s END AS BIGINT) AS lo,
    TRY_CAST(CASE kind WHEN 'prefixed' THEN regexp_extract(e, '^(.*[A-Za-z])([0-9]+)$', 2) ELSE e END AS BIGINT) AS hi
  FROM p WHERE kind IS NOT NULL),
k AS (
  SELECT run_id, course_type, semester, threads, kind, prefix, width, lo, unnest(range(lo, hi + 1)) AS n
  FROM b WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
keys AS (
  SELECT run_id, course_type, semester, threads, n - lo AS position,
         CASE kind WHEN 'prefixed' THEN prefix || lpad(CAST(n AS VARCHAR), CAST(greatest(width, length(CAST(n AS VARCHAR))) AS INTEGER), '0')
              ELSE CAST(n AS VARCHAR) END AS roll_no
  FROM k)"""

KEY_RANGE_SQL = f"""WITH {_RANGES}
SELECT run_id, course_type, semester, roll_no, position FROM keys"""

PENDING_KEYS_SQL = f"""WITH {_RANGES}, {_VALID}
SELECT DISTINCT k.course_type, k.semester, k.roll_no FROM keys k
ANTI JOIN valid v USING (course_type, semester, roll_no)"""

PROGRAM_LOOKUP_SQL = """SELECT r.run_id, r.course_type, coalesce(p.endpoint, d.endpoint) AS endpoint,
       coalesce(p.label, d.label) AS label
FROM run_requests r LEFT JOIN programs p ON r.course_type = p.course_type
LEFT JOIN (SELECT endpoint, label FROM programs WHERE course_type = 'B.Tech') d ON true"""

SHARD_ASSIGNMENT_SQL = f"""WITH {_RANGES}, {_VALID}, rem AS (
  SELECT k.* FROM keys k ANTI JOIN valid v USING (course_type, semester, roll_no))
SELECT run_id, course_type, semester, roll_no,
       row_number() OVER (PARTITION BY run_id ORDER BY position) - 1 AS position,
       (row_number() OVER (PARTITION BY run_id ORDER BY position) - 1) % threads AS shard
FROM rem"""

BUILD_WORKLIST_SQL = f"""WITH {_RANGES}, {_VALID}, rem AS (
  SELECT k.* FROM keys k ANTI JOIN valid v USING (course_type, semester, roll_no)),
sh AS (
  SELECT run_id, course_type, semester, roll_no,
         (row_number() OVER (PARTITION BY run_id ORDER BY position) - 1) % threads AS shard FROM rem),
own AS (
  SELECT * FROM sh QUALIFY row_number() OVER (PARTITION BY course_type, semester, roll_no ORDER BY run_id) = 1)
SELECT o.course_type, o.semester, o.roll_no, o.run_id, o.shard,
       coalesce(p.endpoint, d.endpoint) AS endpoint, coalesce(p.label, d.label) AS label
FROM own o LEFT JOIN programs p ON o.course_type = p.course_type
LEFT JOIN (SELECT endpoint, label FROM programs WHERE course_type = 'B.Tech') d ON true"""

_SHEET_BASE = "sheet_id, course_type, semester, sheet_rank, roll_no, name, result, sgpa, cgpa"

GRADE_UNPIVOT_SQL = f"""WITH u AS (
  UNPIVOT (SELECT * REPLACE ({_strip('roll_no')} AS roll_no) FROM legacy_sheet)
  ON COLUMNS(* EXCLUDE ({_SHEET_BASE})) INTO NAME subject VALUE cell)
SELECT sheet_id, sheet_rank, course_type, semester, roll_no, subject, {_strip('cell')} AS grade
FROM u
WHERE roll_no IS NOT NULL AND roll_no <> '' AND lower(roll_no) <> 'nan'
  AND {_strip('cell')} <> '' AND lower({_strip('cell')}) <> 'nan'"""

COLUMN_WIDTHS_SQL = """WITH u AS (
  UNPIVOT legacy_sheet ON COLUMNS(* EXCLUDE (sheet_id, course_type, semester)) INTO NAME column_name VALUE cell)
SELECT sheet_id, column_name,
       CAST(least(40, greatest(8, greatest(length(column_name), coalesce(max(length(cell)), 0)) + 3)) AS BIGINT) AS width
FROM (SELECT * FROM u) GROUP BY sheet_id, column_name"""

DUPLICATE_CAPTURE_AUDIT_SQL = """SELECT run_id, count(*) AS rows, count(DISTINCT ingest_seq) AS attempts,
       count(*) - count(DISTINCT ingest_seq) AS redelivered FROM captures GROUP BY run_id"""

KEY_PARTS_SQL = """WITH r AS (SELECT DISTINCT roll_no FROM captures),
p AS (
  SELECT roll_no,
    CASE WHEN regexp_full_match(roll_no, '.*[A-Za-z][0-9]+') THEN regexp_extract(roll_no, '^(.*[A-Za-z])([0-9]+)$', 1) END AS prefix,
    CASE WHEN regexp_full_match(roll_no, '.*[A-Za-z][0-9]+')
         THEN TRY_CAST(regexp_extract(roll_no, '^(.*[A-Za-z])([0-9]+)$', 2) AS BIGINT) END AS number,
    CASE WHEN regexp_full_match(roll_no, '.*[A-Za-z][0-9]+')
         THEN CAST(length(regexp_extract(roll_no, '^(.*[A-Za-z])([0-9]+)$', 2)) AS INTEGER) END AS width
  FROM r)
SELECT roll_no, prefix, number, width,
       CASE WHEN prefix IS NOT NULL
            THEN prefix || lpad(CAST(number AS VARCHAR), CAST(greatest(width, length(CAST(number AS VARCHAR))) AS INTEGER), '0') = roll_no END
         AS round_trip,
       substr(roll_no, 1, 4) AS college
FROM p"""

BLOCKED_PAGES_SQL = """SELECT DISTINCT ingest_seq,
       (contains(lower(html), 'service unavailable') OR contains(lower(html), 'access denied')
        OR contains(lower(html), '403 forbidden') OR contains(lower(html), 'too many requests')) AS blocked
FROM captures"""

LATE_CAPTURES_SQL = """WITH a AS (SELECT DISTINCT ingest_seq, run_id, captured_at FROM captures),
h AS (SELECT *, max(captured_at) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM a)
SELECT ingest_seq, run_id, captured_at, (epoch_us(high) - epoch_us(captured_at)) // 1000000 AS lateness_seconds
FROM h WHERE high > captured_at"""

PAGE_SCAN_SQL = """SELECT DISTINCT ingest_seq, run_id, captured_at, course_type, semester, roll_no, alert_text, html
FROM captures"""


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every job that has one."""
    return {
        "valid_records": VALID_RECORDS_SQL,
        "safe_float": SAFE_FLOAT_SQL,
        "result_projection": RESULT_PROJECTION_SQL,
        "done_keys": DONE_KEYS_SQL,
        "results_scan": RESULTS_SCAN_SQL,
        "rank_by_sgpa": RANK_BY_SGPA_SQL,
        "build_report": BUILD_REPORT_SQL,
        "sort_by_sgpa": SORT_BY_SGPA_SQL,
        "top_ranked": TOP_RANKED_SQL,
        "college_toppers": COLLEGE_TOPPERS_SQL,
        "batch_summary": BATCH_SUMMARY_SQL,
        "avg_sgpa": AVG_SGPA_SQL,
        "subject_pass_fail": SUBJECT_PASS_FAIL_SQL,
        "grade_points": GRADE_POINTS_SQL,
        "subject_avg_points": SUBJECT_AVG_POINTS_SQL,
        "failed_subjects": FAILED_SUBJECTS_SQL,
        "backlog_list": BACKLOG_LIST_SQL,
        "status_class": STATUS_CLASS_SQL,
        "grade_class": GRADE_CLASS_SQL,
        "grade_distribution": GRADE_DISTRIBUTION_SQL,
        "college_pass_rates": COLLEGE_PASS_RATES_SQL,
        "cohort_dashboard": COHORT_DASHBOARD_SQL,
        "subject_difficulty": SUBJECT_DIFFICULTY_SQL,
        "student_semester_history": STUDENT_SEMESTER_HISTORY_SQL,
        "subject_backlog_roster": SUBJECT_BACKLOG_ROSTER_SQL,
        "status_vocabulary": STATUS_VOCABULARY_SQL,
        "gpa_validation": GPA_VALIDATION_SQL,
        "subject_code_variants": SUBJECT_CODE_VARIANTS_SQL,
        "store_conflicts": STORE_CONFLICTS_SQL,
        "subject_catalog": SUBJECT_CATALOG_SQL,
        "report_labels": REPORT_LABELS_SQL,
        "key_range": KEY_RANGE_SQL,
        "pending_keys": PENDING_KEYS_SQL,
        "program_lookup": PROGRAM_LOOKUP_SQL,
        "shard_assignment": SHARD_ASSIGNMENT_SQL,
        "build_worklist": BUILD_WORKLIST_SQL,
        "grade_unpivot": GRADE_UNPIVOT_SQL,
        "column_widths": COLUMN_WIDTHS_SQL,
        "duplicate_capture_audit": DUPLICATE_CAPTURE_AUDIT_SQL,
        "key_parts": KEY_PARTS_SQL,
        "blocked_pages": BLOCKED_PAGES_SQL,
        "late_captures": LATE_CAPTURES_SQL,
        "page_scan": PAGE_SCAN_SQL,
    }
