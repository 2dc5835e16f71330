"""Document fingerprints from the middle of the vocabulary (I-Match).

Very common terms say little about a document and very rare ones change with
every edit, so only terms within a band of inverse document frequency count.
A signature hashes the sorted distinct terms of a document that are in the
band and in one random subset of the lexicon. Documents share a signature if
no term of that subset tells them apart. The subsets range from the whole
lexicon to one term in some thousands, so short and long documents alike have
subsets in which they keep a few terms, and the share of equal signatures says
how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.llm.columns import let

LOWEST_IDF = 1.0
HIGHEST_IDF = 7.0
TABLE_BITS = 1 << 20
SHARED_HALVINGS = 3
DRAWS = 12
DRAW_HALVINGS = 8


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of ``text``, sorted; empty for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    terms = F.array_remove(F.array_distinct(words), "")
    return F.sort_array(F.transform(terms, lambda t: F.xxhash64(t)))


def lexicon(
    docs: DataFrame,
    text_col: str = "text",
    lowest_idf: float = LOWEST_IDF,
    highest_idf: float = HIGHEST_IDF,
) -> Column:
    """The terms of ``docs`` within the band, as a table of bits for ``fingerprint``.

    A term's inverse document frequency is ln(documents / documents with it),
    counted over all documents. The upper bound keeps the lexicon small at any
    corpus size: with m distinct terms in a mean document, at most
    m * exp(highest_idf) terms can be that frequent. The table has a fixed size;
    a term outside the band counts as inside if it shares a bit with one.
    """
    total = docs.count()
    counts = (
        docs.select(F.explode(distinct_terms(F.col(text_col))).alias("term")).groupBy("term").count()
    )
    idf = F.log(F.lit(float(max(total, 1))) / F.col("count"))
    slot = F.col("term").bitwiseAND(F.lit(TABLE_BITS - 1))
    words = (
        counts.where(idf.between(lowest_idf, highest_idf))
        .groupBy(F.shiftright(slot, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(term & 63 AS INT))")).alias("bits"))
        .collect()
    )
    table = [0] * (TABLE_BITS // 64)
    for row in words:
        table[row["word"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def fingerprint(text: Column, table: Column) -> Column:
    """The signatures of ``text``, an array of 16-bit numbers; 0 stands for a subset without any of its terms.

    A text none of whose terms are in the lexicon is fingerprinted by all its
    terms, so that it still matches its copies. A text without words, or null,
    has zeros only.
    """

    def in_lexicon(term: Column) -> Column:
        word = F.get(table, F.shiftright(term.bitwiseAND(F.lit(TABLE_BITS - 1)), 6).cast("int"))
        return F.getbit(word, term.bitwiseAND(F.lit(63)).cast("int")) == 1

    return let(
        distinct_terms(text),
        lambda terms: let(
            F.filter(terms, in_lexicon),
            lambda within: _signatures(F.when(F.size(within) > 0, within).otherwise(terms)),
        ),
    )


def _halved(terms: Column, first_bit: int, times: int) -> Column:
    """Signatures of ``terms`` and of ever smaller random subsets, with the last subset as ``kept``."""

    def signature(kept: Column) -> Column:
        digest = F.xxhash64(kept).bitwiseAND(F.lit(0xFFFF)).cast("int")
        return F.when(F.size(kept) > 0, F.greatest(digest, F.lit(1))).otherwise(0)

    def halve(state: Column, bit: Column) -> Column:
        return F.struct(
            F.filter(state["kept"], lambda t: F.getbit(t, bit) == 0).alias("kept"),
            F.concat(state["found"], F.array(signature(state["kept"]))).alias("found"),
        )

    return F.aggregate(
        F.sequence(F.lit(first_bit), F.lit(first_bit + times - 1)),
        F.struct(terms.alias("kept"), F.array().cast("array<int>").alias("found")),
        halve,
    )


def _signatures(terms: Column) -> Column:
    """Signatures of the lexicon, of three halvings of it, and of further halvings in several draws."""

    def further(shared: Column) -> Column:
        draws = [
            _halved(shared["kept"], SHARED_HALVINGS + 20 + 3 * draw, DRAW_HALVINGS)["found"]
            for draw in range(DRAWS)
        ]
        return F.concat(shared["found"], *draws)

    return let(_halved(terms, 20, SHARED_HALVINGS), further)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal signatures, 0 to 1, among the subsets that hold a term of either document.

    Two documents without any terms are alike.
    """
    pairs = F.arrays_zip(one.alias("one"), other.alias("other"))
    counted = F.filter(pairs, lambda p: (p["one"] != 0) | (p["other"] != 0))
    equal = F.filter(counted, lambda p: p["one"] == p["other"])
    return F.when(F.size(counted) > 0, F.size(equal) / F.size(counted)).otherwise(1.0)


def fingerprint_text(signatures: Column) -> Column:
    """A fingerprint as text, four hexadecimal digits per signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 4, "0")), "")
