"""Mining phrases whose words occur together far more often than by chance.

Phrases of all lengths are counted in one cyclic pass over shards of the corpus,
by dynamic itemset counting. Counting starts with single words. As soon as both
phrases that a longer one consists of, without its last and without its first
word, have reached the least count, the longer one is counted too, from the next
shard on, until it has seen every shard once. Frequent phrases thus start within
the first cycle, and rare ones are never counted at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.tables import read_table
from clickwell.session import scratch_path

SHARDS = 3
#: Bytes of text that a task takes at once; texts stay whole.
SLICE_BYTES = 8_000_000
#: Phrases share the places of a table of fixed size, which every task gets. It holds the step from
#: which longer phrases are counted. A phrase that shares both its places may let longer ones be
#: counted in vain; they still see every shard once, so no count changes. With many more frequent
#: phrases than places, most phrases would be counted: raise the least count as the corpus grows.
PLACES = 1 << 22
NEVER = 255

PIECE_ENDS = b".,;:!?\n\v\f\r"
_LOWER_WORDS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(PIECE_ENDS)
)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread hashes of 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(29))


def _starts(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The step from which phrases that contain those with the hashes ``keys`` are counted."""
    places = np.uint64(len(table))
    return np.maximum(table[keys % places], table[(keys >> np.uint64(32)) % places])


class Slice:
    """The words of some texts of one language, in a row."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        letters = b"\n".join(texts).translate(_LOWER_WORDS)
        self.words = letters.split()
        marks = np.frombuffer(letters, np.uint8)
        in_word = np.concatenate([[False], (marks != ord(" ")) & (marks != ord("\n"))])
        piece = np.cumsum(marks == ord("\n"), dtype=np.int32)[in_word[1:] & ~in_word[:-1]]
        #: Words from each on to the end of its piece.
        self.room = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        self.hashes = _mixed(hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode())))

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words that start at the words ``at``."""
        keys = self.hashes[at]
        for place in range(1, size):
            keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at + place])
        return keys

    def phrases(self, table: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each size, the places and hashes of the phrases that may count, and the steps from which they do."""
        at, keys, since = np.arange(len(self.words)), self.hashes, np.zeros(len(self.words), np.uint8)
        for size in range(1, max_words + 1):
            yield size, at, keys, since
            starts = np.full(len(self.words) + 1, NEVER, np.uint8)
            starts[at] = np.maximum(_starts(table, keys), since)
            longer = np.maximum(starts[:-1], starts[1:])
            at = np.flatnonzero((longer != NEVER) & (self.room > size))
            keys, since = self.keys(at, size + 1), longer[at]


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[Slice]:
    """The words of the columns ``lang`` and ``text``."""
    for batch in batches:
        langs, texts = batch["lang"].to_pylist(), batch["text"]
        for lang in sorted(set(langs)):
            part, size = [], 0
            for row in (i for i, own in enumerate(langs) if own == lang):
                part.append((texts[row].as_py() or "").encode())
                size += len(part[-1])
                if size >= most_bytes:
                    yield Slice(lang, part)
                    part, size = [], 0
            if part:
                yield Slice(lang, part)


def _counter(step: int, max_words: int, starts: Callable[[], np.ndarray]) -> Callable:
    """A function that counts the phrases whose turn it is in ``step``: ``key, size, since, count``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            for size, _, keys, since in part.phrases(starts(), max_words):
                turn = (since <= step) & (since > step - SHARDS)
                keys, first, counts = np.unique(keys[turn], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "key": keys.view(np.int64),
                    "size": np.full(len(keys), size, np.int8),
                    "since": since[turn][first].astype(np.int16),
                    "count": counts.astype(np.int64),
                })

    return of_batches


def _both_places() -> Column:
    """The places of the phrase ``key`` in the table, a row for each."""
    halves = F.array("key", F.shiftrightunsigned("key", 32))
    return F.explode(F.transform(halves, lambda half: F.pmod(half, F.lit(PLACES)).cast("int"))).alias("place")


def phrase_counts(docs: DataFrame, least_count: int, max_words: int) -> tuple[DataFrame, np.ndarray]:
    """``key, size, count`` of all phrases that occur ``least_count`` times, and the table of places.

    ``docs`` has the columns ``lang``, without nulls, and ``text``.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "phrases")
    table = np.full(PLACES, NEVER, np.uint8)
    unfinished, finished = None, []
    step = latest = 0
    while step < latest + SHARDS:
        if step + SHARDS >= NEVER:
            raise ValueError("too many shards for phrases of this length")
        shared = spark.sparkContext.broadcast(table)
        shard = docs.where(F.pmod(F.xxhash64("text"), F.lit(SHARDS)) == step % SHARDS)
        counter = _counter(step, max_words, lambda shared=shared: shared.value)
        counts = shard.mapInArrow(counter, "key long, size byte, since short, count long")
        if unfinished is not None:
            counts = counts.unionByName(unfinished)
        ends = F.col("since") + F.lit(SHARDS - 1)
        path = f"{folder}/{step}"
        (
            counts.groupBy("key", "size", "since")
            .agg(F.sum("count").alias("count"))
            .withColumn("done", ends <= step)
            .where(~F.col("done") | (F.col("count") >= least_count))
            .write.parquet(path)
        )
        shared.destroy()
        so_far = spark.read.parquet(path)
        unfinished, done = so_far.where("NOT done").drop("done"), so_far.where("done").drop("done")
        finished.append(done)
        # One row for each place at most, however many phrases there are.
        reached = so_far.where((F.col("count") >= least_count) & (F.col("size") < max_words))
        places = reached.select(_both_places()).distinct().toArrow()["place"].to_numpy()
        new = places[table[places] == NEVER]
        if len(new):
            latest = step + 1
            table = table.copy()
            table[new] = latest
        step += 1
    totals = finished[0]
    for more in finished[1:]:
        totals = totals.unionByName(more)
    return totals.select("key", "size", "count"), table


def _namer(max_words: int, tables: Callable[[], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """A function that writes out phrases with places in the second table, and counts words.

    Returns ``lang, words`` and ``lang, key, phrase, firsts, rests``; the last
    two hold the hashes of both parts of the phrase after each possible cut.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            starts, wanted = tables()
            rows = [{"lang": part.lang, "words": len(part.words)}]
            for size, at, keys, _ in part.phrases(starts, max_words):
                named = np.flatnonzero(_starts(wanted, keys) != NEVER) if size > 1 else at[:0]
                keys, first = np.unique(keys[named], return_index=True)
                at = at[named][first]
                parts = lambda start, length: part.keys(at + start, length).view(np.int64)
                firsts = np.array([parts(0, cut) for cut in range(1, size)]).T
                rests = np.array([parts(cut, size - cut) for cut in range(1, size)]).T
                rows += [
                    {
                        "lang": part.lang,
                        "key": key,
                        "phrase": b" ".join(part.words[start : start + size]).decode(),
                        "firsts": own_firsts,
                        "rests": own_rests,
                    }
                    for key, start, own_firsts, own_rests in zip(
                        keys.view(np.int64).tolist(), at.tolist(), firsts.tolist(), rests.tolist()
                    )
                ]
            yield pa.RecordBatch.from_pylist(rows, _NAME_COLUMNS)

    return of_batches


_NAME_COLUMNS = pa.schema([
    ("lang", pa.string()), ("words", pa.int64()), ("key", pa.int64()), ("phrase", pa.string()),
    ("firsts", pa.list_(pa.int64())), ("rests", pa.list_(pa.int64())),
])


def _names(texts: DataFrame, counts: DataFrame, table: np.ndarray, max_words: int) -> DataFrame:
    """What ``_namer`` writes for the phrases in ``counts``.

    Nearly every frequent phrase occurs in a small part of the texts. The rest
    of the texts is searched only for those that are missing there.
    """
    spark = texts.sparkSession
    folder = scratch_path(spark, "phrase-names")
    in_part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(16)) == 0
    missing = counts.where("size > 1").select("key")
    for number, part in enumerate([in_part, ~in_part]):
        wanted = np.full(PLACES, NEVER, np.uint8)
        wanted[missing.select(_both_places()).distinct().toArrow()["place"].to_numpy()] = 0
        shared = spark.sparkContext.broadcast((table, wanted))
        texts.where(part).mapInArrow(
            _namer(max_words, lambda shared=shared: shared.value),
            "lang string, words long, key long, phrase string, firsts array<long>, rests array<long>",
        ).write.parquet(f"{folder}/part={number}")
        shared.destroy()
        missing = missing.join(spark.read.parquet(f"{folder}/part={number}").select("key"), "key", "left_anti")
    return spark.read.parquet(folder).drop("part")


def _score(count: Column, words: Column, first: Column, rest: Column) -> Column:
    """How many thousandths of its chance frequency a phrase has, rounded down; exact beyond 64 bits."""
    wide = lambda number, digits=18: number.cast(f"decimal({digits},0)")
    return F.call_function("div", wide(count * 1000, 19) * wide(words), wide(first) * wide(rest))


def collocations(docs: DataFrame, least_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    A to Z are lower-cased. Phrases have two to ``max_words`` words, do not
    cross punctuation marks or line ends, and occur at least ``least_count``
    times in the texts of their language (``a``). Cut after any word, a phrase
    has a first part with ``l`` and a rest with ``r`` occurrences; among ``n``
    words, its score is 1000 a n / (l r), rounded down, for the cut where this
    is lowest, and the first of equal ones. A phrase that always occurs inside
    the same longer one is left out. Ranks go by score, then by ``a``, then by
    phrase.

    A null ``lang`` counts as ``und``, a null text as empty. Repeated rows
    count as often as they occur. Other columns are not read. Phrases count as
    equal if their 64-bit hashes are.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, table = phrase_counts(texts, least_count, max_words)
    written = _names(texts, counts, table, max_words)
    words = written.groupBy("lang").agg(F.sum("words").alias("n"))
    names = written.where("key IS NOT NULL").drop("words").dropDuplicates(["key"])
    found = names.join(counts.select("key", F.col("count").alias("a")), "key").join(words, "lang")
    # A phrase with as many occurrences as one that is a word longer always occurs inside it.
    inside = found.select(
        F.explode(F.array(F.element_at("firsts", -1), F.element_at("rests", 1))).alias("key"), "a"
    ).distinct()
    of_part = lambda part, name: counts.select(F.col("key").alias(part), F.col("count").alias(name))
    cuts = (
        found.join(inside, ["key", "a"], "left_anti")
        .select("lang", "key", "phrase", "a", "n", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"))
        .select("*", F.col("parts.firsts").alias("first"), F.col("parts.rests").alias("rest"))
        .join(of_part("first", "l"), "first")
        .join(of_part("rest", "r"), "rest")
    )
    lowest = F.min(F.struct(_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r"))
    return (
        cuts.groupBy("lang", "key", "phrase", "a", "n")
        .agg(lowest.alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
        .withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
