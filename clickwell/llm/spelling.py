"""Grouping spelling variants of words.

Words that differ by one inserted, deleted or replaced letter are found by
asymmetric chunks. The shorter word of a pair gives two disjoint chunks, each
half as long as the word, the longer one all its grams of that length with their
places. One edit leaves a chunk whole and moves it by one letter at most, so a
join of chunks with grams at the same or the next place finds every pair, and
only pairs that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of Latin letters, with the accented ones of western European languages.
WORD = r"[A-Za-zÀ-ÿ]+"


def words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every word of every ``text``, in order, with A to Z lower-cased.

    Null and empty texts have none.
    """
    lowered = F.translate("text", UPPER, UPPER.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))


def near_words(known: DataFrame) -> DataFrame:
    """``word, other`` for every two rows of ``known`` whose words are one edit apart, both ways round.

    ``known`` holds each ``word`` once.
    """
    length = F.length("word")
    # A chunk of a word of `size` letters; sizes differ by one at most.
    chunk = lambda size: F.floor(size / 2).cast("int")
    grams = lambda size: F.transform(
        F.sequence(F.lit(1), length - chunk(size) + 1),
        lambda at: F.struct(size.alias("size"), at.alias("at"), F.substring("word", at, chunk(size)).alias("gram")),
    )
    of_longer = known.where(length > 0).select(
        F.col("word").alias("longer"), F.inline(F.concat(grams(length), F.when(length > 2, grams(length - 1)).otherwise(F.array())))
    )
    at_start = F.struct(F.lit(1).alias("at"), F.substring("word", F.lit(1), chunk(length)).alias("gram"))
    second = length - chunk(length) + 1
    at_end = F.struct(second.alias("at"), F.substring("word", second, chunk(length)).alias("gram"))
    of_shorter = known.where(length > 0).select("word", length.alias("size"), F.inline(F.array(at_start, at_end)))
    moved = of_shorter.select("word", "size", "gram", F.explode(F.array(F.col("at"), F.col("at") + 1)).alias("at"))
    in_order = (F.length("longer") > F.col("size")) | (F.col("longer") > F.col("word"))
    found = (
        moved.join(of_longer, ["size", "gram", "at"])
        .where(in_order & (F.levenshtein("word", "longer", 1) == 1))
        .select("word", F.col("longer").alias("other"))
        .distinct()
    )
    return found.select(F.inline(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps from ``word`` to ``form`` end; each round doubles their length."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(
    occurrences: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the words in ``occurrences``, one ``word`` per row.

    Words of at least ``least_length`` letters and ``least_count`` occurrences
    (``n``) are compared; ``n_near`` of them are one edit away. The most
    frequent of these, of equal ones the first in code-point order, is the
    word's ``form`` if it occurs at least ``times`` times as often. ``root`` is
    the last word on the way from form to form, or the word itself. Null words
    don't count, and other columns are not read.
    """
    if least_length < 2 or times < 2:
        raise ValueError("words need two letters, and forms must be more frequent")
    work_dir(occurrences.sparkSession)
    known = (
        occurrences.where(F.length("word") >= least_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count)
        .checkpoint()
    )
    others = known.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = (
        near_words(known.select("word"))
        .join(others, "other")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n"))
    )
    compared = known.join(near, "word", "left").withColumn("has_form", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))).checkpoint()
    return compared.join(_roots(compared.where("has_form")), "word", "left").select(
        "word",
        F.when(F.col("has_form"), F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("has_form"), F.col("form_n")).alias("form_n"),
    )
