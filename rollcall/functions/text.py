"""Text normalisation as Column expressions.

Captured text is padded with tabs, carriage returns and no-break spaces, so
"stripping" here means removing every Unicode white-space character from both
ends, not only the ASCII space that Spark's ``trim`` removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping: the ASCII controls
# tab, LF, VT, FF, CR, the separators 0x1C-0x1F, space, NEL, no-break space,
# Ogham space mark, the spaces U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


# The same characters as a regular-expression class, for patterns that must
# treat every one of them as white space (Java and RE2 both read \x{...}).
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_token(c) -> Column:
    """Strip and upper-case a status or grade token."""
    return F.upper(strip_ws(c))


def blank_to_null(c) -> Column:
    """Stripped text, or NULL when it is blank or the text ``nan`` in any case."""
    s = strip_ws(c)
    return F.when(s.isNull() | (s == "") | (F.lower(s) == "nan"), F.lit(None).cast("string")).otherwise(s)


def blank_to_empty(c) -> Column:
    """Stripped text, with NULL and ``nan`` (any case) as the empty string."""
    return F.coalesce(blank_to_null(c), F.lit(""))


def title_case(c) -> Column:
    """Title-case by runs of letters: each run's first letter upper, the rest lower.

    A run is broken by any character that is not a cased letter, so
    ``data-base`` becomes ``Data-Base`` and ``3rd`` becomes ``3Rd``.
    """
    chars = F.split(_col(c), "")
    cased = "[\\p{Lu}\\p{Ll}\\p{Lt}]"
    out = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.get(chars, i - 1).rlike(cased), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.array_join(out, "")


# Result-status tests.  They are substring tests on the stripped, upper-cased
# status and deliberately disagree with each other in odd cases: a status that
# holds both PASS and FAIL passes in the summary yet is listed as a failure.
NOT_REGISTERED = "NOT REGISTERED"


def status_passes(status) -> Column:
    """Summary rule: the normalised status contains PASS or CLEAR."""
    s = F.coalesce(normalize_token(status), F.lit(""))
    return s.contains("PASS") | s.contains("CLEAR")


def status_fails(status) -> Column:
    """Backlog rule: the normalised status contains FAIL or is exactly F."""
    s = F.coalesce(normalize_token(status), F.lit(""))
    return s.contains("FAIL") | (s == "F")


def is_not_registered(status) -> Column:
    return F.coalesce(normalize_token(status), F.lit("")) == NOT_REGISTERED


def status_class(status) -> Column:
    """Report colour class of a status: not_registered, fail, pass or other (first rule wins)."""
    s = F.coalesce(normalize_token(status), F.lit(""))
    return (
        F.when(s == NOT_REGISTERED, "not_registered")
        .when(s.contains("FAIL") | (s == "F"), "fail")
        .when(s.contains("PASS") | s.contains("CLEAR"), "pass")
        .otherwise("other")
    )
