"""Tables replaced by writing a new version beside the old one.

A job that replaces a table writes its rows to a folder of their own and then
records that folder in the table's manifest, a small table itself. Readers
trust only the manifest, so a write that fails, at whatever point, leaves the
previous version current and is not in the way of the next one. Nothing is
deleted; old versions can be cleared by a retention job of the owner's
choosing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MANIFEST = "manifest"
MANIFEST_COLUMNS = "version long, folder string, note string"


def versions(spark: SparkSession, root: str) -> list[Row]:
    """The recorded versions of the table at ``root``, oldest first: ``version``, ``folder`` and ``note``."""
    try:
        manifest = spark.read.schema(MANIFEST_COLUMNS).parquet(f"{root.rstrip('/')}/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(manifest.collect(), key=lambda r: r["version"])


def new_folder() -> str:
    """The name, within a table's folder, of a new folder for one version."""
    return f"data/{uuid.uuid4().hex}"


def record_version(spark: SparkSession, root: str, folder: str, note: str = "") -> int:
    """Make what was written to ``folder`` the current version of the table; returns its number.

    The entry is a single file, which appears whole or not at all.
    """
    known = versions(spark, root)
    version = known[-1]["version"] + 1 if known else 0
    entry = spark.range(0, 1, 1, 1).select(
        F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"), F.lit(note).alias("note")
    )
    entry.write.mode("append").parquet(f"{root.rstrip('/')}/{MANIFEST}")
    return version


def write_version(df: DataFrame, root: str) -> int:
    """Store ``df`` as the next version of the table at ``root``; returns that version."""
    folder = new_folder()
    df.write.parquet(f"{root.rstrip('/')}/{folder}")
    return record_version(df.sparkSession, root, folder)


def current_folder(spark: SparkSession, root: str) -> str:
    """The path of the current version of the table at ``root``."""
    known = versions(spark, root)
    if not known:
        raise FileNotFoundError(f"no table stored under {root}")
    return f"{root.rstrip('/')}/{known[-1]['folder']}"


def read_current(spark: SparkSession, root: str, part: str = "") -> DataFrame:
    """The current version of the table at ``root``, or the ``part`` of it that has a folder of its own."""
    return spark.read.parquet(f"{current_folder(spark, root)}/{part}")
