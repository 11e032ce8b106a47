"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import random
import re
from decimal import ROUND_HALF_EVEN, Decimal, localcontext
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.functions import html, numbers, text

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
FAST = settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_safe_float(s):
    if s is None:
        return None
    t = s.strip()
    if not NUM.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_round(fr: Fraction, places=2):
    scaled = fr * 10 ** places
    n, d = abs(scaled.numerator), scaled.denominator
    qq, r = divmod(n, d)
    if 2 * r > d or (2 * r == d and qq % 2 == 1):
        qq += 1
    return math.copysign(qq, scaled) / 10 ** places if qq else 0.0


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


SAFE_CASES = ["nan", "inf", "-inf", "7.5d", "8,25", "N/A", "--", "", "1e99", " 8.25 ", "\t9\xa0", "1e999",
              "+.5", "5.", ".", "1_0", "0x10", "٣", "-0", "1E-3", None]


def test_safe_float_cases(spark):
    got = [r[0] for r in one_col(spark, SAFE_CASES).select(numbers.safe_float("v")).collect()]
    assert got == [py_safe_float(s) for s in SAFE_CASES]


@FAST
@given(st.lists(st.text(alphabet="0123456789.eE+- \t\xa0ab", max_size=8), min_size=1, max_size=20))
def test_safe_float_property(spark, values):
    got = [r[0] for r in one_col(spark, values).select(numbers.safe_float("v")).collect()]
    assert got == [py_safe_float(s) for s in values]


@FAST
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(1, 10**5)), min_size=1, max_size=20))
def test_rounded_ratio_is_exact_half_even(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(numbers.rounded_ratio("n", "d", 2, 100)).collect()]
    assert got == [py_round(Fraction(100 * n, d)) for n, d in pairs]


def test_exact_mean_of_texts(spark):
    cases = [["2.675", "2.675"], ["8.345"], ["1.005", "1.015"], ["6.215", "bad", ""], ["1e99", "1"]]
    for vals in cases:
        df = one_col(spark, vals)
        g = df.agg(*numbers.mean_aggregates("v", "m")).select(numbers.exact_mean("m")).collect()[0][0]
        nums = [Decimal(v) for v in vals if py_safe_float(v) is not None]
        with localcontext() as ctx:
            ctx.prec = 200
            want = (sum(nums) / len(nums)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert math.isclose(g, float(want), rel_tol=1e-12), (vals, g, want)


@FAST
@given(st.lists(st.text(alphabet=" \t\r\n\xa0 　ab", max_size=6), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    got = [r[0] for r in one_col(spark, values).select(text.strip_ws("v")).collect()]
    assert got == [v.strip() for v in values]


@FAST
@given(st.lists(st.text(alphabet="abAB -'3xyéÉ.", max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python(spark, values):
    got = [r[0] for r in one_col(spark, values).select(text.title_case("v")).collect()]
    assert got == [v.title() for v in values]


def test_status_rules(spark):
    cases = {"PASS": ("pass", True, False), "NOT CLEARED": ("pass", True, False),
             "PASS (FAIL IN LAB)": ("fail", True, True), "F": ("fail", False, True), "ATKT": ("other", False, False),
             " not\xa0registered ": ("other", False, False), "NOT REGISTERED": ("not_registered", False, False),
             "": ("other", False, False), None: ("other", False, False), "Fail in CS702": ("fail", False, True)}
    df = one_col(spark, list(cases))
    got = df.select(text.status_class("v"), text.status_passes("v"), text.status_fails("v")).collect()
    assert [tuple(r) for r in got] == list(cases.values())


def test_percent_text(spark):
    df = spark.createDataFrame([(50.0,), (85.71,), (100.0,), (0.0,), (33.33,)], "p double")
    assert [r[0] for r in df.select(numbers.percent_text("p")).collect()] == ["50.0%", "85.71%", "100.0%", "0.0%", "33.33%"]


def test_blank_to_null(spark):
    got = [r[0] for r in one_col(spark, [" x ", "", " NaN ", None, "\xa0"]).select(text.blank_to_null("v")).collect()]
    assert got == ["x", None, None, None, None]


def test_mean_keeps_long_fractions_and_huge_values(spark):
    # The first would be a tie, and end as 0.0, if its last digit were lost.
    for texts, want in (["0.0050000001"], 0.01), (["9.123456789012345678", "9.123456789012345678"], 9.12), (["1e99", "1"], 5e98):
        df = spark.createDataFrame([(text,) for text in texts], "v string")
        got = df.agg(*numbers.mean_aggregates("v", "m")).select(numbers.exact_mean("m")).first()[0]
        assert abs(got - want) <= 1e-12 * want


def test_means_of_a_table_equal_fractions(spark, tables_root):
    from rollcall.operators.analytics import avg_sgpa

    rows = spark.read.parquet(f"{tables_root}/sf0.1/stored_records.parquet")
    values = {}
    for r in rows.collect():
        values.setdefault((r["course_type"], r["semester"]), []).append((r["sgpa"] or "").strip())
    for r in avg_sgpa(rows).collect():
        readable = [Fraction(Decimal(v)) for v in values[r["course_type"], r["semester"]] if py_safe_float(v) is not None]
        assert r["n_sgpa"] == len(readable)
        assert r["avg_sgpa"] == (float(round(sum(readable) / len(readable), 2)) if readable else None)


# Made-up markup, regular and broken.
MARKUP = [
    "<!DOCTYPE html>", "<title>A &amp; B</title>", "<title>", "<title>a<b></title>", "<script>var a = '<tr><td>X';</script>", "<style>a</style >",
    "<script>", "<script src='a'/>", "</script>", "<!-- <td>x</td> -->", "<!-->", "<!--a--b-->", "<table>", "</table>", "<tr>", "</tr>",
    '<td id="a">', "<td ID='b'>", '<td  class="id=" id="c"  >', '<td id="&lt;">', "<TH>", "</td>", "</th >", "<p>", '<br/>', '<input id="i" />', "<b", "<", "<3",
    "a", " b ", "&nbsp;", "&lt", "&", "\n", "<textarea>", "</textarea>", "<span/>", '<span id="s">', "</span>", "</>", "<?php ?>", "<div id>", "<tbody>",
]


def test_regular_markup_reads_like_any_other(monkeypatch):
    rng = random.Random(3)
    pages = ["".join(rng.choices(MARKUP, k=rng.randrange(14))) for _ in range(20000)]
    got = [html.parse_page(page) for page in pages]
    monkeypatch.setattr(html._PageParser, "feed_regular", lambda self, page: False)
    assert got == [html.parse_page(page) for page in pages]


def test_regular_pages_are_spared_the_general_tokenizer(monkeypatch):
    fed = []
    monkeypatch.setattr(html.HTMLParser, "feed", lambda self, page: fed.append(page))
    page = '<!DOCTYPE html><script>var a = "<tr>";</script><table><tr><td>IT801<td><span id="x">A &amp; B</span></table>'
    assert html.parse_page(page) == ("IT801 A & B", [("x", "A & B")], [["IT801", "A & B"]])
    assert not fed


def test_text_by_id_equals_that_of_the_whole_page():
    rng = random.Random(4)
    parts = [*MARKUP, '<b id="xA">7<b>', '<span id="a">8.1 </span>', '<td id="&#97;">9</td>', '<br id="a">']
    for page in ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20000)]:
        texts = [text for name, text in html.parse_page(page)[1] if "a" in name.lower()]
        assert html.text_by_id(page, "A") == (texts[0] if texts else "")
    assert html.text_by_id(None, "A") == ""


def test_text_by_id_builds_no_tree_for_plain_text(monkeypatch):
    monkeypatch.setattr(html, "parse_page", None)
    assert html.text_by_id('<table><tr><td>SGPA<td><span id="x_lblSGPA"> 8.1&nbsp;</span></table>', "lblsgpa") == "8.1"
    assert html.text_by_id("<table><tr><td>SGPA</table>", "lblsgpa") == ""
