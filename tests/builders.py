"""Small inputs built in the tests: line tables, click lines and message tables."""

from __future__ import annotations

import datetime as dt

from clickwell.schema import CLICK_FIELDS, CLICK_WIDTH

POS = {name: i for i, name in enumerate(CLICK_FIELDS)}


def click_line(width: int = CLICK_WIDTH, **fields) -> str:
    values = [""] * width
    for name, value in fields.items():
        values[POS[name]] = value
    return "\t".join(values)


def line_rows(lines: list[str], file_name: str = "f.tsv", first_id: int = 0) -> list[tuple]:
    return [(first_id + i, file_name, i + 1, v) for i, v in enumerate(lines)]


def line_df(spark, lines: list[str], file_name: str = "f.tsv"):
    return spark.createDataFrame(
        line_rows(lines, file_name), "line_id bigint, file_name string, line_no int, value string"
    )


def message_rows(values: list[str | None], partition: int = 0, start: dt.datetime | None = None,
                 step_seconds: int = 1, first_offset: int = 0) -> list[tuple]:
    start = start or dt.datetime(2025, 11, 3, 10, 0, 0)
    rows = []
    for i, v in enumerate(values):
        ts = start + dt.timedelta(seconds=step_seconds * i)
        rows.append((
            "site-hits", partition, first_offset + i, ts, 0, None,
            None if v is None else bytearray(v.encode("utf-8")),
        ))
    return rows


MESSAGE_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int,"
    " key binary, value binary"
)

# Visitor file of the hand-written edge cases (ids and dates are made up for the tests).
USER_LINES = [
    "SWID\tBIRTH_DT\tGENDER_CD",
    "U1\t08-Apr-84\tF",
    "U2\t7-Feb-50\tM",
    "U3\t\t",
    "U4\t01-Jan-40\tU",
    "null\t01-Jan-90\tF",
    "NULL\t01-Jan-90\tM",
    "Null\t01-Jan-00\tF",
    "SWID\tBIRTH_DT\tGENDER_CD",
]

PRODUCT_LINES = [
    "url\tcategory",
    "/a\tbooks",
    "/b\tshoes\textra",
    "/b\tsale",
    "/c\t\textra",
    "url\tcategory",
    "/d\t",
]


def fixture_click_lines() -> list[str]:
    """Ten click lines covering matches, braces, repeated keys, padding and malformed widths."""
    rows = [
        dict(sessionId="s1", productUrl="/a", swId="U1", col_177=" x ", col_178=" x "),
        dict(sessionId="s2", productUrl="/a", swId="{U2}"),
        dict(sessionId="s3", productUrl="/b", swId="U3"),
        dict(sessionId="s4", productUrl=" /a ", swId="U1"),
        dict(sessionId="", productUrl="/a", swId="U4"),
        dict(sessionId="s6", productUrl="/zzz", swId="U1"),
        dict(sessionId="s7", productUrl="/a", swId="null"),
        dict(sessionId=" ", productUrl="/a", swId="Null"),
    ]
    lines = [click_line(col_3=str(i + 1), **r) for i, r in enumerate(rows)]
    lines.append(click_line(width=179, col_3="9", sessionId="s9", productUrl="/c", swId="U1"))
    lines.append(click_line(width=177, col_3="10", sessionId="s10", productUrl="/a", swId="U1"))
    return lines
