"""Text, status and arithmetic Column helpers.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented lower-case letters and their plain forms, position by position.
# Names are lower-cased first, so only lower-case forms are needed.
ACCENTED = "áàäâãåéèëêíìïîóòöôõúùüûñç"
PLAIN = "aaaaaaeeeeiiiiooooouuuunc"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: Column | str) -> Column:
    """Strip surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def norm_name(col: Column | str, collapse: bool = False) -> Column:
    """Matching key for names: trimmed, lower-cased, accents stripped.

    With ``collapse`` inner runs of white space become one space.
    """
    out = F.translate(F.lower(clean_text(col)), ACCENTED, PLAIN)
    if collapse:
        out = F.regexp_replace(out, r"\s+", " ")
    return out


def norm_status(col: Column | str) -> Column:
    """Status as compared everywhere: trimmed and lower-cased."""
    return F.lower(clean_text(col))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when den is null or zero."""
    n = _c(num).cast("double")
    d = _c(den).cast("double")
    return F.when(d != 0, n / d)


def pct(num: Column | str, den: Column | str) -> Column:
    """100 x num / den as a double; null when den is null or zero."""
    n = _c(num).cast("double")
    d = _c(den).cast("double")
    return F.when(d != 0, F.lit(100.0) * n / d)


def season_of(date_col: Column | str) -> Column:
    """Southern-hemisphere season of a date."""
    m = F.month(_c(date_col))
    return (F.when(m.isin(12, 1, 2), "summer")
            .when(m.isin(3, 4, 5), "autumn")
            .when(m.isin(6, 7, 8), "winter")
            .otherwise("spring"))


def month_start(date_col: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(date_col), "month")
