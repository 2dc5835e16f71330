"""String clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what the JVM's String.trim removes.
JAVA_WHITESPACE = "".join(chr(code) for code in range(0x21))


def java_trim(col: Column | str) -> Column:
    """Trim every character up to U+0020 (spaces, tabs, CR, LF, controls) from both ends.

    Spark's ``trim`` removes only spaces, so a field padded with a CR or a
    control character would survive it.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(JAVA_WHITESPACE))


def remove_braces(col: Column | str) -> Column:
    """Remove every ``{`` and ``}`` anywhere in a visitor id (``{ABC}`` -> ``ABC``)."""
    return F.translate(F.col(col) if isinstance(col, str) else col, "{}", "")


def drop_final_cr(col: Column | str) -> Column:
    """Drop one carriage return at the end of a line written with CRLF breaks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.endswith(c, F.lit("\r")), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def field_count(col: Column | str, sep: str = "\t") -> Column:
    """Number of ``sep``-separated fields in a line, empty fields included.

    Counts separators instead of splitting, which is cheaper for the width
    check that runs on every line.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit(""))) + 1).cast("int")
