"""A training corpus from raw documents, in stages.

Each stage takes the documents that the stage before kept. Between stages they
are written as Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm import language, mixing, personal_data, sentencepiece, simhash
from clickwell.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without a recognisable one go.

    The languages are learnt from ``lang``. If it names none, all texts with a letter stay as they are.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    found = language.identify(docs, model, "_lang", "_lang_score")
    return found.where(F.col("_lang") != language.UNKNOWN).select(
        *(F.col("_lang").alias(c) if c == "lang" else F.col(c) for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows."""
    found = personal_data.find(docs, personal_data.train(docs), "_spans")
    return (
        found.withColumn("text", personal_data.masked(F.col("text"), F.col("_spans")))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return mixing.mix(docs, mixing.rotating_schedules(docs)).select(*docs.columns)


def stored_order(docs: DataFrame) -> Column:
    """A number that rises, with gaps, in the order in which the rows of ``docs`` were written.

    Spark reads files in any order, but their names count the tasks that wrote
    them and the files of each task. Rows that are not from such files are
    numbered in the order in which they are read.
    """
    as_read = F.monotonically_increasing_id()
    try:
        file = docs.metadataColumn("_metadata")
        docs.select(file["row_index"])
    except AnalysisException:
        return as_read
    part = lambda group: F.regexp_extract(file["file_name"], r"^part-(\d+)-.*?(?:-c(\d+))?(?:\.\w+)*$", group)
    task, number = part(1).try_cast("long"), F.coalesce(part(2).try_cast("long"), F.lit(0))
    # 21 bits for the task, 12 for its file and 30 for the row.
    return F.coalesce(F.shiftleft(task, 42) + F.shiftleft(number, 30) + file["row_index"], as_read)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids, each with its ``position`` in the training order."""
    placed = docs.withColumn("position", stored_order(docs))
    return sentencepiece.encode(placed, sentencepiece.load_model(), "position")


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the ``documents`` in the folder ``sf_dir`` after all stages.

    Sorted by ``position`` they are in training order.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
