"""Page tokenising and record extraction on hand-written pages.

All pages, names and grades here are made up for the tests.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as hst
from pyspark.sql import functions as F

from rollcall.functions.html import parse_page
from rollcall.operators import extract as ex

WORKED_PAGE = """<html><head><script>var t = "<tr><td>ZZ999</td><td>x</td><td>F</td></tr>";</script></head>
<body><div id="main_pnlGrading">
<span id="main_lblNameGrading">Student <b>A</b></span>
<span id="main_lblFname">Parent A</span>
<span id="main_lblResultNewGrading">PASS</span>
<span id="main_lblSGPA">8.50</span> <span id="main_LBLCGPA">8.10</span>
<table>
<tr><th>Subject</th><th>Title</th><th>Grade</th></tr>
<tr><td>cs701- [T]</td><td>data-base systems</td><td>b</td><td>a+</td></tr>
<tr><td>2</td><td>CS 702</td><td>4</td><td>F</td></tr>
<tr><td>3</td><td>CS 702</td><td>4</td><td>B+</td></tr>
<tr><td>CS703</td><td>A</td></tr>
<tr><td>CS704</td><td>Networks</td><td>--</td></tr>
</table></div></body></html>"""


def pages(spark, *htmls):
    rows = [(i, "B.Tech", "7", f"R{i}", h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "ingest_seq long, course_type string, semester string, roll_no string, html string")


def test_worked_page_record(spark):
    r = ex.parse_records(pages(spark, WORKED_PAGE)).collect()[0]
    assert (r["name"], r["father_name"], r["result_status"], r["sgpa"], r["cgpa"]) == (
        "StudentA", "Parent A", "PASS", "8.50", "8.10")
    assert r["subjects"] == {"CS701- [T]": "A+", "CS 702": "B+"}


def test_worked_page_subject_rows(spark):
    rows = ex.subject_code(ex.html_table_rows(pages(spark, WORKED_PAGE)))
    titles = {r["code"]: r["title"] for r in ex.subject_title(rows).collect()}
    assert titles["CS701- [T]"] == "Data-Base Systems"
    picked = {(r["row_pos"], r["code"], r["grade"]) for r in ex.grade_pick(rows).collect()}
    assert picked == {(1, "CS701- [T]", "A+"), (2, "CS 702", "F"), (3, "CS 702", "B+")}


def test_unclosed_cells_and_nested_tables():
    html = ("<table><tr><td>a<table><tr><td>x<td>y<td>z</tr></table></td><td>b<td>c</table>"
            "<table><tr><td>1<td>2<tr><td>3</table>")
    text, ids, rows = parse_page(html)
    assert rows == [["axyz", "x", "y", "z", "b", "c"], ["x", "y", "z"], ["1", "2"], ["3"]]
    assert text == "a x y z b c 1 2 3"


def test_scripts_styles_comments_entities_and_void_elements():
    html = ('<style>td{x:1} /* <tr><td>S1</td><td>S2</td><td>S3</td></tr> */</style>'
            '<p id="p1">A&amp;B&nbsp;C<br>D<!-- <span id="hidden">no</span> --><img id="im" src=x>E</p>'
            '<script>document.write("<p id=\'js\'>js</p>")</script>')
    text, ids, rows = parse_page(html)
    assert rows == []
    assert [i for i, _ in ids] == ["p1", "im"]
    assert dict(ids)["p1"] == "A&B\xa0CDE"
    assert dict(ids)["im"] == ""
    assert text == "A&B\xa0C D E"


def test_first_matching_id_wins_even_when_empty(spark):
    html = '<span id="x_lblNameGrading"></span><span id="lblName">Later</span>'
    r = ex.header_fields(pages(spark, html)).collect()[0]
    # The fallback pattern is a substring too, so it finds the same empty element first.
    assert r["name"] == ""
    html2 = '<span id="lblName_x"></span><span id="lblNameGrading2">Z</span>'
    r2 = ex.header_fields(pages(spark, html2)).collect()[0]
    assert r2["name"] == "Z"


def test_roll_falls_back_to_page_roll(spark):
    df = spark.createDataFrame([(1, "B.Tech", "7", "", '<span id="lblRollNo">0101CS1</span>')],
                               "ingest_seq long, course_type string, semester string, roll_no string, html string")
    assert ex.header_fields(df).collect()[0]["roll_no"] == "0101CS1"


def test_page_without_name_or_subjects_gives_no_record(spark):
    assert ex.parse_records(pages(spark, "<p>No Result</p>")).count() == 0


def test_last_graded_row_wins_and_title_case(spark):
    html = ("<table><tr><td>IT-101</td><td>first-year 3rd o'clock</td><td>a</td></tr>"
            "<tr><td>x</td><td>it-101</td><td>c+</td><td>zz</td></tr></table>")
    df = pages(spark, html)
    r = ex.parse_records(df).collect()[0]
    assert r["subjects"] == {"IT-101": "C+"}
    rows = ex.subject_code(ex.html_table_rows(df))
    title = ex.subject_title(rows).where(F.col("row_pos") == 0).collect()[0]["title"]
    assert title == "first-year 3rd o'clock".title()


def test_subject_code_patterns():
    from rollcall.operators.extract import SUBJECT_CODE
    import re

    py = re.compile(SUBJECT_CODE.replace("(?U)", ""))
    for cell, ok in [("CS701", True), ("CS-701", True), ("CS 701", True), ("cs701 [T]", True),
                     ("CS - 701", True), ("C701", False), ("ABCDEF701", False), ("CS70", False), ("7CS701", False)]:
        assert bool(py.match(cell)) == ok, cell


NAME_CASES = [
    WORKED_PAGE,
    '<span id="x_lblNameGrading"></span><span id="lblName">Later</span>',
    '<div id="lblNameBox"><span id="lblNameGrading"></span>inner</div><span id="lblName">Z</span>',
    '<div id="lblNameBox">outer<span id="lblNameGrading">G</span></div>',
    '<input id="lblNameGrading"><span id="lblName">N</span>',
    '<!-- <span id="lblNameGrading">hidden</span> --><span id="lblName">Shown</span>',
    '<script>var s = "<span id=lblNameGrading>js</span>";</script><span id="LBLNAME">Caps</span>',
    '<p>no name here</p>',
    '<span id="lblName">Unclosed <b>bold',
]


def test_name_only_tokenizer_equals_full_parse():
    from rollcall.functions.html import page_name_only

    def by_id(ids, pat):
        return next((t for i, t in ids if pat.lower() in i.lower()), "")

    for html in NAME_CASES:
        _, ids, _ = parse_page(html)
        assert page_name_only(html) == (by_id(ids, "lblNameGrading") or by_id(ids, "lblName")), html


def test_name_only_tokenizer_on_captured_pages(tables_root):
    import os

    import pyarrow.parquet as pq

    from rollcall.functions.html import page_name_only

    for folder in ("sf0.01", "odd"):
        for html in pq.read_table(os.path.join(tables_root, folder, "captures.parquet"), columns=["html"]).column(0).to_pylist():
            _, ids, _ = parse_page(html)
            want = next((t for i, t in ids if "lblnamegrading" in i.lower()), "") or \
                next((t for i, t in ids if "lblname" in i.lower()), "")
            assert page_name_only(html) == want


# Made-up markup fragments, including broken ones, for the fuzz tests below.
FRAGMENTS = ["<table>", "</table>", "<tr>", "</tr>", "<td>", "</td>", "<th>", "<p>", "</p>", "<div>", "</div>",
             "<b>", "</b>", "<br>", "<br/>", "<!-- c ", " -->", "<script>", "</script>", "<style>", "</style>",
             '<span id="lblNameGrading">', '<span id="x_lblName">', '<span id="lblSGPA">', "</span>",
             '<input id="lblNameGradingX" value="v">', "&amp;", "&nbsp;", "&#9;", "&#xD800;", "<", ">", " a ",
             "CS701", "A+", "F", "\t", "\xa0", "Name", "<![CDATA[x]]>", "<?php ?>", "<!DOCTYPE html>"]


@settings(max_examples=300, deadline=None)
@given(hst.lists(hst.sampled_from(FRAGMENTS), max_size=40))
def test_tokenizer_never_fails_and_name_parse_agrees(parts):
    from rollcall.functions.html import page_name_only

    html = "".join(parts)
    text, ids, rows = parse_page(html)
    assert isinstance(text, str) and all(isinstance(c, str) for r in rows for c in r)
    want = next((t for i, t in ids if "lblnamegrading" in i.lower()), "") or \
        next((t for i, t in ids if "lblname" in i.lower()), "")
    assert page_name_only(html) == want
