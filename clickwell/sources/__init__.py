"""Scans: line tables, text files, dimensions, the click log and the click stream."""

from clickwell.sources.lines import drop_header, first_line, read_line_table, read_text_lines
from clickwell.sources.dimensions import (
    catalog_dimension,
    malformed_catalog_lines,
    malformed_visitor_lines,
    read_products,
    read_users,
    visitor_dimension,
    with_age,
)
from clickwell.sources.clicks import (
    malformed_click_lines,
    parse_clicks,
    read_clicks,
)
from clickwell.sources.stream import (
    decode_messages,
    malformed_messages,
    parse_click_stream,
    read_click_stream,
    read_message_table_stream,
)

__all__ = [
    "catalog_dimension",
    "decode_messages",
    "drop_header",
    "first_line",
    "malformed_catalog_lines",
    "malformed_click_lines",
    "malformed_messages",
    "malformed_visitor_lines",
    "parse_click_stream",
    "parse_clicks",
    "read_click_stream",
    "read_clicks",
    "read_line_table",
    "read_message_table_stream",
    "read_products",
    "read_text_lines",
    "read_users",
    "visitor_dimension",
    "with_age",
]
