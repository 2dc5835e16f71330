"""Near-duplicate detection by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits. Two
fingerprints at most ``max_distance`` bits apart have a value between them
that is at most half that distance from each. Every fingerprint is therefore
filed under all values within half the distance, and fingerprints that meet
under one value are linked. No pair within the distance is missed, and no two
documents are compared unless they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.tables import read_table
from clickwell.operators.graph import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned number.

    A to Z are lower-cased and words end at ASCII white space. A text shorter
    than a shingle counts as one shingle; a text without words, or null, gets
    zero. A bit is set if it is set in more than half of the shingles' hashes,
    repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs``; the fingerprint is a signed 64-bit number."""

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([simhash(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInPandas(of_batch, schema)


def linked_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``left, right``: links that join all fingerprints within ``max_distance`` bits.

    ``distinct`` holds each fingerprint once. The fingerprints filed under one
    value are all within the distance of each other, and there are at most as
    many as there are values within half the distance; each is linked to the
    smallest of them.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    flips = [
        reduce(or_, (1 << bit for bit in bits), 0)
        for size in range(max_distance // 2 + 1)
        for bits in combinations(range(BITS), size)
    ]
    masks = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in flips))
    filed = distinct.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    smallest = F.min("fingerprint").over(Window.partitionBy("variant"))
    return (
        filed.select(smallest.alias("left"), F.col("fingerprint").alias("right"))
        .where("left <> right")
        .distinct()
        .where(F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_distance)
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that can be reached
    over links, the document's own included. Texts without words are linked
    like any others. Rows without a ``doc_id`` take part; a component that
    has no ids at all has a null ``component_id``. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    # Reading the texts is the costly part, and each fingerprint is used several times.
    marked = fingerprints(docs, shingle_words).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = linked_fingerprints(classes.select("fingerprint"), max_distance)
    joined = connected_components(links, "left", "right").withColumnRenamed("node", "fingerprint")
    members = classes.join(joined, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of ``docs``, whole, for each group of near-duplicates: that with the smallest ``doc_id``.

    If several rows have that id, one of them stays. Of rows without an id,
    one of each distinct text stays.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    textual = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    repeat = F.row_number().over(Window.partitionBy("doc_id", textual).orderBy(F.xxhash64("text")))
    return (
        docs.join(kept, F.col("doc_id") == F.col("_kept_id"), "left")
        .where("_kept_id IS NOT NULL OR doc_id IS NULL")
        .withColumn("_repeat", repeat)
        .where("_repeat = 1")
        .select(*docs.columns)
    )


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate ``documents``; fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
