"""The click history: click files parsed once into a typed, stored table.

Reports by day and joins by visitor read this table instead of raw lines. Each
run loads the file dates that are not stored yet, whether one day's files or a
backlog of many, and records them in the table's manifest (see
``sinks.tables``) as its last step, so a run that fails leaves no trace.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.dates import click_timestamp
from clickwell.functions.visitors import visitor_key
from clickwell.plans.oracle_sql import CLICKS_CTE, with_ctes
from clickwell.plans.tables import HIT_LOG, Tables
from clickwell.session import scratch_path
from clickwell.sinks.tables import record_version, versions
from clickwell.sources.clicks import click_field_columns, malformed_click_lines, well_formed_lines

FIELDS_AS_THEY_CAME = [
    "ipAddress", "productUrl", "language", "domain", "sysSpec", "city", "country", "areaCode", "state",
]
HISTORY_COLUMNS = ["line_id", "click_time", "reg_time", "visitor", "session", "retry", *FIELDS_AS_THEY_CAME]
STORED_SCHEMA = (
    "line_id long, click_time timestamp, reg_time timestamp, visitor string, session string, retry boolean, "
    + ", ".join(f"{name} string" for name in FIELDS_AS_THEY_CAME)
    + ", digest binary, load string, click_day date"
)
LINE_SCHEMA = "line_id long, file_name string, line_no int, value string, fields int, load string"
LATER_RETRY_SCHEMA = "line_id long, load string"
UNDATED = "undated"


def file_date_text() -> Column:
    """The ``dt=`` date in a line's file name as text; ``undated`` if there is none."""
    date = F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(date != "", date).otherwise(UNDATED)


def typed_clicks(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Click lines as typed columns, with the click's day and a digest of the line."""
    fields = well_formed_lines(lines, on_malformed).select("line_id", "_text", *click_field_columns("_text"))
    session = F.trim("sessionId")
    return fields.select(
        "line_id",
        click_timestamp("clickTime").alias("click_time"),
        click_timestamp("regTime").alias("reg_time"),
        visitor_key("swId").alias("visitor"),
        F.when(session != "", session).alias("session"),
        *FIELDS_AS_THEY_CAME,
        F.unhex(F.md5("_text")).alias("digest"),
    ).withColumn("click_day", F.to_date("click_time"))


class ClickHistory:
    """A stored click table, laid out by click day and, within a day, by visitor.

    ``retry`` marks a click whose line was logged before, under a smaller line
    id and in whatever file. A load looks for such lines among its own and
    among the stored clicks of the same days, since equal lines have equal click
    times. If it brings the earlier line of a stored click, it notes that
    click's id beside the table. Once all dates are loaded, the table is
    therefore the same whatever their order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loaded_dates(self) -> set[str]:
        """File dates (``YYYY-MM-DD``) that are in the table."""
        return {date for v in versions(self.spark, self.root) for date in v["note"].split(",")}

    def _read(self, part: str, schema: str) -> DataFrame:
        loads = [f"{self.root}/{part}/{v['folder']}" for v in versions(self.spark, self.root)]
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{part}").parquet(*loads)

    def clicks(self) -> DataFrame:
        """All stored clicks, one row per logged line."""
        stored = self._read("clicks", STORED_SCHEMA)
        later = self._read("later_retries", LATER_RETRY_SCHEMA).select("line_id").distinct()
        # Only dates loaded out of order leave such retries; most tables need no join.
        if not later.isEmpty():
            stored = stored.join(later.withColumn("later", F.lit(True)), "line_id", "left").withColumn(
                "retry", F.col("retry") | F.col("later").isNotNull()
            )
        return stored.select(*HISTORY_COLUMNS, "click_day")

    def quarantined(self) -> DataFrame:
        """Malformed lines that loads with ``on_malformed="drop"`` left out."""
        return self._read("malformed", LINE_SCHEMA).drop("load")

    def load(self, lines: DataFrame, on_malformed: str = "fail") -> list[str]:
        """Add the file dates among ``lines`` that are not stored yet; returns them.

        A file date must be given whole. Dates that are stored already change
        nothing. Malformed lines fail the load, or with ``on_malformed="drop"``
        are kept apart (see ``quarantined``).
        """
        found = {r[0] for r in lines.select(file_date_text()).distinct().collect()}
        dates = sorted(found - self.loaded_dates())
        if not dates:
            return []
        fresh_lines = lines.where(file_date_text().isin(dates))
        fresh = typed_clicks(fresh_lines, on_malformed)
        days = [r[0] for r in fresh.select("click_day").distinct().collect()]
        same_day = F.col("click_day").isin([d for d in days if d is not None])
        stored = self._read("clicks", STORED_SCHEMA).where(same_day | F.col("click_day").isNull() if None in days else same_day)
        keys = ["line_id", "digest"]
        repeated = (
            fresh.select(*keys).unionByName(stored.select(*keys))
            .groupBy("digest")
            .agg(F.min("line_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .select("digest", "first_id")
        )
        folder = f"load={uuid.uuid4().hex}"
        layout = ["click_day", "visitor", "click_time"]
        (
            fresh.join(repeated, "digest", "left")
            .withColumn("retry", F.coalesce(F.col("line_id") > F.col("first_id"), F.lit(False)))
            .select(*HISTORY_COLUMNS, "digest", "click_day")
            .repartitionByRange(*layout)
            .sortWithinPartitions(*layout)
            .write.partitionBy("click_day").parquet(f"{self.root}/clicks/{folder}")
        )
        later = stored.where("NOT retry").join(repeated, "digest").where("line_id > first_id").select("line_id")
        later.write.parquet(f"{self.root}/later_retries/{folder}")
        malformed_click_lines(fresh_lines).write.parquet(f"{self.root}/malformed/{folder}")
        record_version(self.spark, self.root, folder, note=",".join(dates))
        return dates


def click_history_from_tables(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load all file dates of the click log that ``table_path`` lacks (a new table by default); return the table."""
    t = Tables(spark, tables_dir)
    history = ClickHistory(spark, table_path or scratch_path(spark, "click_history"))
    history.load(t.lines(HIT_LOG), on_malformed="drop")
    return history.clicks().select(*HISTORY_COLUMNS)


CLICK_HISTORY_SQL = with_ctes(CLICKS_CTE) + f"""
, numbered AS (
  SELECT line_id, row_number() OVER (PARTITION BY regexp_replace(value, '\\r$', '') ORDER BY line_id) AS copy
  FROM hit_log)
SELECT line_id, try_strptime(clickTime, '%Y-%m-%d %H:%M:%S') AS click_time,
       try_strptime(regTime, '%Y-%m-%d %H:%M:%S') AS reg_time,
       CASE WHEN upper(trim(translate(swId, '{{}}', ''))) NOT IN ('', 'NULL')
            THEN upper(trim(translate(swId, '{{}}', ''))) END AS visitor,
       nullif(trim(sessionId), '') AS session, copy > 1 AS retry, {", ".join(FIELDS_AS_THEY_CAME)}
FROM clicks JOIN numbered USING (line_id)"""
