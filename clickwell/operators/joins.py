"""Enrichment joins: clicks to products, then to visitors.

All joins are inner equi-joins on exact, case-sensitive strings: unmatched
clicks drop out, a repeated dimension key multiplies the clicks that match
it, and ``''`` matches ``''``.

Join strategy: the product catalog is small and does not grow with traffic,
so it is broadcast, but only after its size is checked; beyond the limit the
join stays a shuffle join. The visitor dimension grows with the audience and
is never broadcast by force; AQE turns the join into a broadcast at run time
when the real size allows, and splits skewed partitions (a shared kiosk id
can carry a large share of all clicks) when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; else leave it.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _maybe_broadcast(df: DataFrame, broadcast: bool | str, max_rows: int) -> DataFrame:
    if broadcast == "auto":
        return bounded_broadcast(df, max_rows)
    return F.broadcast(df) if broadcast else df


def join_products(
    clicks: DataFrame,
    products: DataFrame,
    broadcast: bool | str = "auto",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Clicks joined to the catalog on ``productUrl = url``; click columns, then url, category.

    Works on batch and streaming clicks (a stream-static join).
    """
    side = _maybe_broadcast(products, broadcast, max_broadcast_rows)
    return clicks.join(side, clicks["productUrl"] == side["url"], "inner")


def join_users(
    clicks: DataFrame,
    users: DataFrame,
    key: str = "swId",
    broadcast: bool | str = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Clicks joined to visitors on ``key = uId``; adds uId, birth_dt, gender_cd, age.

    The batch job strips braces from ``swId`` first; the stream does not, so
    there ``{ABC}`` does not match ``ABC``.
    """
    side = _maybe_broadcast(users, broadcast, max_broadcast_rows)
    return clicks.join(side, clicks[key] == side["uId"], "inner")


# Streaming clicks use the same operators as a stream-static join.
stream_join_products = join_products
stream_join_users = join_users
