"""Near-duplicate detection by a chosen-path similarity join over word shingles.

Every text becomes the set of its distinct shingles, and every set a short list
of minwise tokens; two sets agree in a token as often as they are similar. Each
of several independent trees sends a set down a few branches, chosen by hashes
of its tokens, so that similar sets meet in the same nodes. Small nodes are
compared exhaustively. In a large node, sets close to its centre, made of the
most frequent tokens, form a group. Sets so close that all their partners are in
the group too go no further, and the rest branches again.

The groups found this way hold every linked pair, but also pairs that only look
alike. The full sets of each group are therefore compared exactly, in blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.tables import read_table
from clickwell.operators.graph import connected_components
from clickwell.operators.joins import bounded_broadcast

TOKENS = 64
#: Expected branches of a set per node, and independent trees. Two sets that are 85% similar
#: miss each other in a tree with a chance of 0.2 (0.3 in very deep ones), so in all with 0.3^8.
BRANCHES = 2
TREES = 8
#: Sets in a node that is compared exhaustively, and in a block of full sets.
SMALL_NODE = 1_000
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 1 << 18

_numbers = np.random.default_rng(20_240_229)
_FACTORS = _numbers.integers(0, 1 << 32, TOKENS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _numbers.integers(0, 1 << 32, TOKENS, dtype=np.uint32)
_TREE_SEEDS = _numbers.integers(0, 1 << 63, TREES, dtype=np.uint64)
_TOKEN_SEEDS = _numbers.integers(0, 1 << 63, TOKENS, dtype=np.uint64)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A to Z are lower-cased and words end at ASCII white space. A text shorter
    than a shingle is one shingle; a text without words, or null, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        shingles = _mixed(shingles + hashes[place : place + len(shingles)])
    return np.unique(shingles)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` orders of all shingles, the first one in the set."""
    numbers = shingles.astype(np.uint32)
    first = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(numbers), 512):
        ranks = numbers[start : start + 512, None] * _FACTORS
        ranks ^= _OFFSETS
        np.minimum(first, ranks.min(axis=0), out=first)
    return first


def branches(nodes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, children)``: the nodes to which sets in ``nodes`` go on; ``tokens`` has a row for each.

    A hash of node and token chooses the token or not, so sets choose alike
    the tokens that they share.
    """
    children = _mixed(nodes[:, None] ^ _mixed(_TOKEN_SEEDS + tokens.astype(np.uint64)))
    rows, chosen = np.nonzero(_mixed(children) < np.uint64((1 << 64) // TOKENS * BRANCHES))
    return rows, children[rows, chosen]


def _marks(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, size and hash of the shingle set, one byte of each token, and the first nodes in all trees."""

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch["text"]]
            tokens = [minwise_tokens(s) for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets],
                "sketch": [t.astype(np.uint8).tobytes() for t in tokens],
                "nodes": [
                    branches(_TREE_SEEDS, np.broadcast_to(t, (TREES, TOKENS)))[1].view(np.int64) for t in tokens
                ],
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_shingles long, set_id long, sketch binary, nodes array<long>"
    return docs.select("doc_id", "text").mapInPandas(of_batch, columns)


def _stars(alike: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The first member and all others of each connected group, from a symmetric matrix of links."""
    left = np.ones(len(alike), bool)
    for first in range(len(alike)):
        if not left[first]:
            continue
        group = new = alike[first] & left
        while new.any():
            new = alike[new].any(axis=0) & ~group
            group = group | new
        left &= ~group
        left[first] = group[first] = False
        if group.any():
            yield first, np.flatnonzero(group)


def _sketches(column: pa.Array) -> np.ndarray:
    """The sketches of a binary column, one per row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TOKENS)


def _pairs(left: list[np.ndarray], right: list[np.ndarray]) -> pa.RecordBatch:
    whole = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
    return pa.RecordBatch.from_pydict({"left": whole(left), "right": whole(right)})


def _compare_small_nodes(members: DataFrame, least: float) -> DataFrame:
    """``left, right``: links that join the sets of each node whose tokens agree in a share of ``least`` or more."""

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([0, *batch["sizes"].to_pylist()])
            ids = batch["ids"].flatten().to_numpy(zero_copy_only=False)
            sketches = _sketches(batch["sketches"].flatten())
            left, right = [], []
            sizes = np.diff(ends)
            firsts = ends[:-1][sizes == 2]
            alike = (sketches[firsts] == sketches[firsts + 1]).mean(axis=1) >= least
            left.append(ids[firsts[alike]])
            right.append(ids[firsts[alike] + 1])
            for node in np.flatnonzero(sizes > 2):
                own = slice(ends[node], ends[node + 1])
                alike = np.array([(sketches[own] == s).mean(axis=1) >= least for s in sketches[own]])
                for first, others in _stars(alike):
                    left.append(np.full(len(others), ids[own][first]))
                    right.append(ids[own][others])
            yield _pairs(left, right)

    grouped = members.groupBy("node").agg(
        F.count(F.lit(1)).alias("sizes"), F.collect_list("set_id").alias("ids"), F.collect_list("sketch").alias("sketches")
    )
    return grouped.where("sizes > 1").drop("node").mapInArrow(of_batch, "left long, right long")


def _branch_large_nodes(members: DataFrame, near: float, core: float) -> DataFrame:
    """Group the sets around the centre of their node and send the rest on.

    Returns rows ``node, set_id, sketch``. Without a ``sketch`` they say that the
    set is in the group of ``node``, else that it is a member of the new ``node``.
    """

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, nodes = _sketches(batch["sketch"]), batch["node"].to_numpy()
            agree = (sketches == _sketches(batch["centre"])).mean(axis=1)
            grouped, rest = np.flatnonzero(agree >= near), np.flatnonzero(agree < core)
            rows, children = branches(nodes[rest].view(np.uint64), sketches[rest])
            yield pa.RecordBatch.from_pydict({
                "node": np.concatenate([nodes[grouped], children.view(np.int64)]),
                "set_id": batch["set_id"].take(pa.array(np.concatenate([grouped, rest[rows]]))),
                "sketch": pa.concat_arrays([
                    pa.nulls(len(grouped), pa.binary()), batch["sketch"].take(pa.array(rest[rows]))
                ]),
            })

    centre = F.concat(*(F.mode(F.substring("sketch", place + 1, 1)) for place in range(TOKENS)))
    centres = members.groupBy("node").agg(centre.alias("centre"))
    return members.join(bounded_broadcast(centres), "node").mapInArrow(of_batch, "node long, set_id long, sketch binary")


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """``left, right``: links that join all sets of ``similarity`` or more, and some others.

    Some links lead over nodes of the trees instead of sets. ``sets`` holds each shingle set once, with its ``set_id``, ``sketch`` and
    first ``nodes``.
    """
    # The share of equal tokens stays within five standard deviations of the similarity.
    slack = 5 * (similarity * (1 - similarity) / TOKENS) ** 0.5
    least = similarity - slack
    # Shares of different tokens add up at most, so partners of a set in the core are near the centre.
    near = max(0.25, least - 0.4)
    core = near + (1 - similarity) + slack
    links = []
    members = sets.select(F.explode("nodes").alias("node"), "set_id", "sketch")
    while True:
        large = members.groupBy("node").count().where(F.col("count") > SMALL_NODE).select("node").checkpoint()
        if large.isEmpty():
            links.append(_compare_small_nodes(members, least))
            break
        large = bounded_broadcast(large)
        links.append(_compare_small_nodes(members.join(large, "node", "left_anti"), least))
        # Stored, because centres and branching both read them.
        in_large = members.join(large, "node", "left_semi").checkpoint()
        found = _branch_large_nodes(in_large, near, core).checkpoint()
        links.append(found.where("sketch IS NULL").select(F.col("node").alias("left"), F.col("set_id").alias("right")))
        members = found.where("sketch IS NOT NULL")
    joined = links[0]
    for more in links[1:]:
        joined = joined.unionByName(more)
    return joined.distinct()


def _exact_links(sets: DataFrame, percent: int) -> DataFrame:
    """``left, right``: links that join the sets of each block whose similarity is ``percent`` or more."""

    def of_block(block: pa.Table) -> pa.Table:
        ids = block["set_id"].to_numpy()
        shingles = block["shingles"].combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        order = np.argsort(sizes, kind="stable")
        ids, sizes = ids[order], sizes[order]
        codes = np.unique(shingles.take(pa.array(order)).flatten().to_numpy(), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        in_set = np.zeros(codes.max() + 1, bool)
        alike = np.eye(len(ids), dtype=bool)
        for one in range(len(ids) - 1):
            # Larger sets than this can't be similar enough.
            end = np.searchsorted(sizes, sizes[one] * 100 // percent, "right")
            if end <= one + 1:
                continue
            own = codes[starts[one] : starts[one + 1]]
            in_set[own] = True
            shared = np.add.reduceat(
                in_set[codes[starts[one + 1] : starts[end]]], starts[one + 1 : end] - starts[one + 1], dtype=np.int64
            )
            in_set[own] = False
            linked = 100 * shared >= percent * (sizes[one] + sizes[one + 1 : end] - shared)
            alike[one, one + 1 : end] = alike[one + 1 : end, one] = linked
        stars = list(_stars(alike))
        return pa.Table.from_batches([
            _pairs([np.full(len(others), ids[first]) for first, others in stars], [ids[others] for _, others in stars])
        ])

    return sets.groupBy("group", "block").applyInArrow(of_block, "left long, right long")


def _blocks(groups: DataFrame) -> DataFrame:
    """The rows ``group, set_id, n_shingles``, each once for every ``block`` in which its full set is compared.

    A group of more than one block's size is dealt into parts, and each two
    parts meet in one block.
    """
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    sizes = groups.groupBy("group").agg(parts.alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), "parts")
    other = lambda k: F.struct(F.least(part, k).alias("low"), F.greatest(part, k).alias("high"))
    met = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), other), lambda b: b["low"] < b["high"])
    alone = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))
    return groups.join(sizes, "group").select("group", "set_id", F.explode(F.when(F.col("parts") == 1, alone).otherwise(met)).alias("block"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    Documents are linked if their sets of distinct shingles share at least
    ``percent`` of all shingles that either has. ``component_id`` is the
    smallest ``doc_id`` that can be reached over links, the document's own
    included, and ``kept`` marks the documents that have it. Texts without
    words, or null, have no shingles and no links. Rows without a ``doc_id``
    take part, but are never kept; a component without any ids has a null
    ``component_id``. Columns other than ``doc_id`` and ``text`` are not read.

    Links between shingle sets are exact; a similar pair is missed only if it
    meets in no tree, with a chance below one in ten thousand. Sets count as
    equal if their 64-bit hashes are.
    """
    marked = _marks(docs, shingle_words).checkpoint()
    sets = marked.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"),
        *(F.first(name).alias(name) for name in ("n_shingles", "sketch", "nodes")),
    ).checkpoint()
    groups = connected_components(candidate_links(sets, percent / 100), "left", "right")
    compared = (
        sets.select("set_id", "first_id", "n_shingles")
        .join(groups.select(F.col("node").alias("set_id"), F.col("component").alias("group")), "set_id")
        .checkpoint()
    )
    links = connected_components(
        _exact_links(_blocks(compared).join(_full_sets(docs, compared, shingle_words), "set_id"), percent), "left", "right"
    )
    members = sets.select("set_id", "first_id").join(links.withColumnRenamed("node", "set_id"), "set_id")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    named = members.join(smallest, "component").select("set_id", "smallest_id")
    alone = sets.select("set_id", "first_id")
    return (
        marked.join(alone, "set_id", "left")
        .join(named, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("smallest_id", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``set_id, shingles`` of the documents whose ids are ``first_id`` in ``wanted``."""

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                sets = [shingle_set(text, shingle_words) for text in batch["text"][start : start + 100]]
                yield pd.DataFrame({
                    "set_id": [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets],
                    "shingles": [s.view(np.int64) for s in sets],
                })

    ids = bounded_broadcast(wanted.select(F.col("first_id").alias("_wanted_id")).distinct())
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_wanted_id")), "left_semi")
    return texts.select("text").mapInPandas(of_batch, "set_id long, shingles array<long>")


def near_duplicate_sets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group ``documents`` that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
