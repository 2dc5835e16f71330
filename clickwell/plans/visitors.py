"""Visitor reports: activity profiles (built at once or merged date by date) and identity clusters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.operators.graph import min_label_components
from clickwell.operators.joins import bounded_broadcast
from clickwell.plans.facts import click_facts
from clickwell.plans.oracle_sql import CLICKS_CTE, with_ctes
from clickwell.plans.tables import Tables
from clickwell.session import scratch_path
from clickwell.sinks.tables import new_folder, read_current, record_version, versions, write_version
from clickwell.sources.clicks import file_date

PROFILE_COLUMNS = [
    "visitor", "first_seen", "last_seen", "clicks", "sessions", "active_days", "top_product",
]


PRODUCT, SESSION, DAY = "p", "s", "d"


def profile_state(clicks: DataFrame) -> DataFrame:
    """The mergeable pieces of the profile as one keyed table.

    One row per (visitor, kind, item): kind 'p' is a product URL with its
    click count and first/last time, 's' a trimmed session id, 'd' an active
    day. Each click contributes one row of each kind; one aggregate, combined
    in every task before its shuffle, reduces them.
    """
    facts = click_facts(clicks).where(F.col("visitor").isNotNull())
    session = F.trim("sessionId")
    items = F.array(
        F.struct(F.lit(PRODUCT).alias("kind"), F.col("productUrl").alias("item")),
        F.struct(F.lit(SESSION).alias("kind"), F.when(session != "", session).alias("item")),
        F.struct(F.lit(DAY).alias("kind"), F.col("day").cast("string").alias("item")),
    )
    exploded = facts.select("visitor", "t", F.explode(items).alias("e")).where(F.col("e.item").isNotNull())
    return merge_state(exploded.select("visitor", "e.kind", "e.item", F.lit(1).cast("long").alias("n"),
                                       F.col("t").alias("t0"), F.col("t").alias("t1")))


def merge_state(state: DataFrame) -> DataFrame:
    """Combine state rows of the same (visitor, kind, item): counts add, times widen."""
    return state.groupBy("visitor", "kind", "item").agg(
        F.sum("n").alias("n"), F.min("t0").alias("t0"), F.max("t1").alias("t1")
    )


def profile_from_state(state: DataFrame) -> DataFrame:
    """One profile row per visitor from merged state rows, in a single aggregate."""
    is_product = F.col("kind") == PRODUCT
    return state.groupBy("visitor").agg(
        F.min(F.when(is_product, F.col("t0"))).alias("first_seen"),
        F.max(F.when(is_product, F.col("t1"))).alias("last_seen"),
        F.sum(F.when(is_product, F.col("n"))).cast("long").alias("clicks"),
        F.count_if(F.col("kind") == SESSION).alias("sessions"),
        F.count_if(F.col("kind") == DAY).cast("int").alias("active_days"),
        F.min(F.when(is_product, F.struct((-F.col("n")).alias("k"), F.col("item").alias("p"))))
        .getField("p").alias("top_product"),
    )


def visitor_profile(clicks: DataFrame) -> DataFrame:
    """One activity row per visitor: first and last click, clicks, sessions, active days, top product.

    The top product is the URL with most clicks, ties by smallest URL; it is
    chosen by an aggregate over (visitor, product) counts, so a visitor with
    a huge history is reduced in every task before the shuffle.
    """
    return profile_from_state(profile_state(clicks))


VISITOR_PROFILE_SQL = with_ctes(CLICKS_CTE) + """
, v AS (SELECT * FROM click_facts WHERE visitor IS NOT NULL),
tp AS (SELECT visitor, arg_min(productUrl, (-n, productUrl)) AS top_product
       FROM (SELECT visitor, productUrl, count(*) AS n FROM v GROUP BY 1, 2) GROUP BY 1)
SELECT v.visitor, min(t) AS first_seen, max(t) AS last_seen, count(*) AS clicks,
       count(DISTINCT CASE WHEN trim(sessionId) <> '' THEN trim(sessionId) END) AS sessions,
       CAST(count(DISTINCT day) AS INTEGER) AS active_days, tp.top_product
FROM v JOIN tp ON v.visitor = tp.visitor GROUP BY v.visitor, tp.top_product"""


def write_profile(profile: DataFrame, path: str) -> int:
    """Store the profile as the new current version of the table at ``path``."""
    return write_version(profile, path)


class ProfileStore:
    """A visitor profile table kept up to date by merging one file date of clicks at a time.

    Beside the profile it stores what each date added to the mergeable state
    that the profile is computed from (see ``profile_state``). A merge stores the
    state of its date, computes the rows of the visitors seen on it from all that
    is known of them, and keeps the other rows. Only then is the new version
    recorded, together with its date. So a merge that fails at any point changes nothing and can be
    repeated, and merging a recorded date again is a no-op. Once every date is
    merged, in any order, the profile equals ``visitor_profile`` over all
    clicks at once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merged_dates(self) -> set[dt.date]:
        return {dt.date.fromisoformat(v["note"]) for v in versions(self.spark, self.root)}

    def profile(self) -> DataFrame:
        return read_current(self.spark, self.root, "profile").select(*PROFILE_COLUMNS)

    def merge(self, clicks: DataFrame, date: dt.date) -> bool:
        """Merge the clicks of one file date into the state and the profile.

        Returns False, changing nothing, when that date is merged already.
        """
        if date in self.merged_dates():
            return False
        known = [v["folder"] for v in versions(self.spark, self.root)]
        folder = new_folder()
        profile_state(clicks).write.parquet(f"{self.root}/{folder}/added")
        added = self.spark.read.parquet(f"{self.root}/{folder}/added")
        seen = bounded_broadcast(added.select("visitor").distinct())
        history = self.spark.read.parquet(*(f"{self.root}/{f}/added" for f in [*known, folder]))
        # Dealt by visitor, the rows are shuffled once for both aggregates.
        profile = profile_from_state(merge_state(history.join(seen, "visitor", "left_semi").repartition("visitor")))
        if known:
            profile = profile.unionByName(self.profile().join(seen, "visitor", "left_anti"))
        profile.write.parquet(f"{self.root}/{folder}/profile")
        record_version(self.spark, self.root, folder, note=date.isoformat())
        return True


def merge_file_date(spark: SparkSession, hit_log_path: str, store_root: str, date: dt.date) -> bool:
    """The daily job: merge one file date of a stored click log into the profile store.

    Only lines of that date's files are read: the ``file_name`` filter is a
    string predicate that Parquet evaluates against row-group statistics and
    that a date-partitioned layout prunes to one folder. Returns False when
    the date was merged before.
    """
    from clickwell.session import use_utc
    from clickwell.sources.clicks import parse_clicks
    from clickwell.sources.lines import read_line_table

    use_utc(spark)
    lines = read_line_table(spark, hit_log_path).where(F.col("file_name").startswith(f"hits/dt={date.isoformat()}/"))
    return ProfileStore(spark, store_root).merge(parse_clicks(lines, on_malformed="drop"), date)


def visitor_identity_components(clicks: DataFrame) -> DataFrame:
    """Clusters of visitor ids linked by shared site sessions.

    component: the smallest visitor id of the cluster; size: its number of visitors.
    """
    facts = click_facts(clicks).where(F.col("visitor").isNotNull())
    links = facts.select("visitor", F.trim("sessionId").alias("session")).where(F.col("session") != "")
    labels = min_label_components(links, "visitor", "session")
    visitors = facts.select("visitor").distinct()
    labelled = visitors.join(labels, "visitor", "left").select(
        "visitor", F.coalesce("component", "visitor").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("visitor", "component", "size")


def visitor_profile_from_tables(
    spark: SparkSession, tables_dir: str, table_path: str | None = None
) -> DataFrame:
    """Build the visitor profile, store it as a table and read it back."""
    path = table_path or scratch_path(spark, "visitor_profile")
    write_profile(visitor_profile(Tables(spark, tables_dir).clicks()), path)
    return read_current(spark, path)


def visitor_profile_upsert_from_tables(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Merge every file date of the click log into a profile store, newest date first.

    Dates are merged out of order on purpose: the result does not depend on
    the order in which dates arrive.
    """
    t = Tables(spark, tables_dir)
    store = ProfileStore(spark, store_path or scratch_path(spark, "visitor_profile_store"))
    # The log is parsed once; each run then takes one file date of it, as a
    # daily job reading only that date's files would.
    clicks = t.clicks(keep=("file_name",)).withColumn("_file_date", file_date("file_name"))
    clicks = clicks.select("clickTime", "sessionId", "productUrl", "swId", "_file_date").persist()
    try:
        dates = [r["_file_date"] for r in clicks.select("_file_date").distinct().collect()]
        for date in sorted((d for d in dates if d is not None), reverse=True):
            store.merge(clicks.where(F.col("_file_date") == F.lit(date)), date)
    finally:
        clicks.unpersist()
    return store.profile()


def visitor_identity_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of visitor ids linked by shared site sessions, over the input tables in ``tables_dir``."""
    return visitor_identity_components(Tables(spark, tables_dir).clicks())


VISITOR_PROFILE_UPSERT_SQL = VISITOR_PROFILE_SQL
