"""Visitor-level expressions: normalised ids, gender codes and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwell.functions.text import remove_braces

# Ids that stand for "no visitor" once normalised.
ANONYMOUS_IDS = ["", "NULL"]

# Age bands: (label, lowest age, highest age); ages below 18 (negative ages
# included) fall in '<18', NULL ages in 'unknown'.
AGE_BANDS = [
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visitor_key(swid: Column | str = "swId") -> Column:
    """Visitor of a logged click: braces removed, trimmed, upper-cased; NULL if anonymous.

    ``{abc}``, `` ABC`` and ``{{ABC}}`` are all visitor ``ABC``; ``''`` and
    ``null`` in any case are anonymous clicks.
    """
    key = F.upper(F.trim(remove_braces(_col(swid))))
    return F.when(~key.isin(*ANONYMOUS_IDS), key)


def stream_visitor_key(swid: Column | str = "swId") -> Column:
    """Visitor of a streamed click, whose fields are already trimmed on parse."""
    key = F.upper(remove_braces(_col(swid)))
    return F.when(~key.isin(*ANONYMOUS_IDS), key)


def gender_code(gender: Column | str = "gender_cd") -> Column:
    """'F' or 'M' after trimming and upper-casing; anything else is 'U'."""
    g = F.upper(F.trim(_col(gender)))
    return F.when(g.isin("F", "M"), g).otherwise(F.lit("U"))


def age_band(age: Column | str = "age") -> Column:
    """Bucket an age into the reporting bands."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit("unknown")).when(a < 18, F.lit("<18"))
    for label, low, high in AGE_BANDS:
        expr = expr.when(a.between(low, high), F.lit(label))
    return expr.otherwise(F.lit("65+"))
