"""Line-oriented inputs.

Every text input is handled as a DataFrame of lines with the columns
``file_name``, ``line_no`` (1-based, may be NULL for raw text files) and
``value`` (the line without its line break). Lines come either from a line
table (Parquet with ``line_id, file_name, line_no, value``, as an ingestion
layer stores raw files) or straight from text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ["line_id", "file_name", "line_no", "value"]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that Spark cannot split over the cluster's cores.

    A file stored as one Parquet row group (or one gzip file) is read by a
    single task, and every expression above the scan would run in that task.
    When the scan has fewer partitions than the default parallelism, the
    rows are dealt round-robin to that many partitions; a large input,
    already split into many scan tasks, is left as it is.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_line_table(spark: SparkSession, path: str, balance: bool = True) -> DataFrame:
    """Read a Parquet line table (``line_id, file_name, line_no, value``).

    With ``balance`` an unsplittable table is spread over the cores (see ``spread``).
    """
    df = spark.read.parquet(path).select(*LINE_COLUMNS)
    return spread(df) if balance else df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (a file, a folder or a glob; compressed files too) as lines.

    Line numbers are not known for raw text, so ``line_no`` is NULL and
    ``line_id`` is NULL; ``file_name`` is the file each line came from.
    """
    df = spark.read.text(path)
    return df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        "value",
    )


def first_line(lines: DataFrame) -> Column:
    """The first line of a line set, in (file_name, line_no) order, as a scalar column.

    It is a scalar subquery: Spark runs one small aggregate for it and the
    main query filters with a constant, so no line set is collected.
    """
    return lines.select(
        F.min(F.struct("file_name", "line_no", "value")).getField("value")
    ).scalar()


def drop_header(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Drop every line equal to the header, wherever it recurs.

    With no ``header`` given, the header is the very first line of the set
    (smallest file name, then smallest line number). For raw text files,
    whose line numbers are unknown, pass the header explicitly or use
    ``header_of_text_files``.
    """
    head = F.lit(header) if header is not None else first_line(lines)
    return lines.where(F.col("value") != head)


def header_of_text_files(spark: SparkSession, path: str) -> str | None:
    """First line of the lexicographically first non-empty file under ``path``.

    The file list comes from the file system listing, so nothing is scanned
    but the first line of that one file.
    """
    for name in sorted(spark.read.text(path).inputFiles()):
        row = spark.read.text(name).limit(1).first()
        if row is not None:
            return row["value"]
    return None
