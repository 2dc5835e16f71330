"""URL expressions: the plain form, path endings and query parameters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwell.functions.text import java_trim

#: What a decoder writes for bytes that are not UTF-8.
UNDECODABLE = "\ufffd"


def without_query(url: Column | str) -> Column:
    """The URL up to its first ``?`` or ``#``."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def plain_url(url: Column | str) -> Column:
    """A form that URLs share if they differ only in spelling.

    The URL is cut before its first ``?`` or ``#`` and trimmed; its scheme and
    host are lower-cased, and ``https`` becomes ``http``. The path keeps its
    case. Text without ``://`` is only cut and trimmed.
    """
    short = java_trim(without_query(url))
    host = F.regexp_extract(short, r"(?s)^.*?://[^/]*", 0)
    path = F.substring(short, F.length(host) + 1, F.length(short))
    return F.concat(F.regexp_replace(F.lower(host), "^https://", "http://"), path)


def query_parameter(url: Column | str, name: str) -> Column:
    """The raw value of the first parameter ``name`` in the query, ``''`` if it has none, NULL without the parameter."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    parameter = rf"(?:^|&){re.escape(name)}(?:=([^&]*))?(?=&|$)"
    return F.when(F.regexp_like(query, F.lit(parameter)), F.regexp_extract(query, parameter, 1))


def decoded_parameter(raw: Column) -> Column:
    """A query value with ``+`` read as a space and ``%XX`` as bytes of UTF-8; as it is if it can't be decoded."""
    decoded = F.try_url_decode(F.when(~F.regexp_like(raw, F.lit("%(?![0-9A-Fa-f]{2})")), raw))
    # Bytes that are not UTF-8 leave more replacement characters than the value spells out.
    failed = F.regexp_count(decoded, F.lit(UNDECODABLE)) > F.regexp_count(raw, F.lit(f"(?i)%EF%BF%BD|{UNDECODABLE}"))
    return F.when(decoded.isNull() | failed, raw).otherwise(decoded)


def search_term(url: Column | str) -> Column:
    """What a click on a search page searched for, NULL on other pages and for empty searches.

    The term is the parameter ``q``, decoded, lower-cased and with single
    spaces; accents and scripts stay as they are.
    """
    words = F.trim(F.regexp_replace(F.lower(decoded_parameter(query_parameter(url, "q"))), r"(?U)\s+", " "))
    return F.when(F.endswith(F.trim(without_query(url)), F.lit("/search")) & (words != ""), words)
