"""Layout of a click record.

A click line holds 178 tab-separated fields. Thirteen positions carry names;
every other position i (0-based) is called ``col_{i+1}``.
"""

from __future__ import annotations

CLICK_WIDTH = 178

# Named click fields by 0-based position.
NAMED_CLICK_FIELDS = {
    0: "sessionId",
    1: "clickTime",
    7: "ipAddress",
    12: "productUrl",
    13: "swId",
    27: "language",
    38: "domain",
    39: "regTime",
    43: "sysSpec",
    49: "city",
    50: "country",
    51: "areaCode",
    52: "state",
}

CLICK_FIELDS: list[str] = [
    NAMED_CLICK_FIELDS.get(i, f"col_{i + 1}") for i in range(CLICK_WIDTH)
]

# Header line of the visitor files and of the product catalog.
VISITOR_COLUMNS = ["uId", "birth_dt", "gender_cd"]
CATALOG_COLUMNS = ["url", "category"]

CLICK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
