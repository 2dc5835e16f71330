"""Language identification by cross-parsing.

A text is cut into phrases, each the longest piece that occurs somewhere in a
sample of a language. The better the sample predicts the text, the longer the
phrases, so the language that needs the fewest of them wins. The suffix
automaton of a sample finds these phrases in one step per letter.

A small sample predicts even its own language badly. So a language's count is
measured against a number between what texts of that language need with its
sample and what texts of the most similar other language need with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import isqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.tables import read_table

UNKNOWN = "und"
SAMPLE_CHARS = 24_000
EXCERPT_CHARS = 300
# Texts are parsed in windows of this many letters, side by side; each starts a new phrase.
WINDOW = 256
NEW_PHRASE = 1 << 30
# A sample is parsed in this many parts, each with the others, to learn what its language's texts need.
PARTS = 4


@dataclass(frozen=True)
class PhraseTable:
    """The automaton of a language's sample, where a letter that ends a match starts the next phrase.

    A symbol is read as two digits, ``high`` and ``low``, so that the table stays
    small however many letters a script has: ``first`` leads from a state and the
    high digit to a row of ``second``, and that leads with the low digit to the next
    state. A transition that begins a new phrase has the bit ``NEW_PHRASE`` set.
    """

    high: np.ndarray
    low: np.ndarray
    first: np.ndarray
    second: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """For each language the phrases of its sample, over shared symbols.

    ``symbols`` maps code points to symbols: 0 for anything but letters, one for
    each letter of any sample, and the last for letters that no sample has.
    ``needs`` says how many phrases each sample usually takes, as a multiple of
    the mean of all samples.
    """

    languages: list[str]
    symbols: np.ndarray
    tables: list[PhraseTable]
    needs: np.ndarray


def _suffix_automaton(sample: list[int]) -> list[dict[int, int]]:
    """For each state of the automaton of all substrings, the next state by symbol."""
    links, lengths, moves = [-1], [0], [{}]
    last = 0
    for symbol in sample:
        new = len(moves)
        links.append(0)
        lengths.append(lengths[last] + 1)
        moves.append({})
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = links[at]
        if at >= 0:
            target = moves[at][symbol]
            if lengths[target] != lengths[at] + 1:
                # The substrings that end here need a state of their own.
                split = len(moves)
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                moves.append(dict(moves[target]))
                links[target] = split
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = split
                    at = links[at]
                target = split
            links[new] = target
        last = new
    return moves


def _phrase_table(sample: np.ndarray, n_symbols: int) -> PhraseTable:
    """The table of a sample of symbols; those that it lacks are all the same to it."""
    letters = np.unique(sample)
    own = np.zeros(n_symbols, np.int32)
    own[letters] = np.arange(1, len(letters) + 1)
    base = isqrt(len(letters)) + 1
    moves = _suffix_automaton(own[sample].tolist())
    states = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
    symbols = np.fromiter(chain.from_iterable(moves), np.int64, len(states))
    targets = np.fromiter(chain.from_iterable(m.values() for m in moves), np.int64, len(states)) * base
    at_start = states == 0
    restart = np.full(base * base, NEW_PHRASE, np.int32)
    restart[symbols[at_start]] = targets[at_start] | NEW_PHRASE
    restart = restart.reshape(base, base)
    # The first rows only restart; each state and high digit that go on have a row of their own.
    states, symbols, targets = states[~at_start], symbols[~at_start], targets[~at_start]
    used, row = np.unique(states * base + symbols // base, return_inverse=True)
    first = np.tile(np.arange(base, dtype=np.int32), len(moves))
    first[used] = base + np.arange(len(used))
    second = np.concatenate([restart, restart[used % base]])
    second[base + row, symbols % base] = targets
    return PhraseTable(own // base, own % base, first * base, second.ravel())


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def train(
    labelled: DataFrame,
    sample_chars: int = SAMPLE_CHARS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Learn the languages in ``lang`` from about ``sample_chars`` characters of ``text`` each.

    The sample is made of excerpts of at most ``excerpt_chars`` characters
    around random places of random texts, about twice as many as are needed, so
    that what reaches the driver has a fixed size per language. Copies of a text
    count once, and where a language has few texts, each gives several excerpts.
    Rows without language or text are left out.
    """
    rows = labelled.select("lang", "text").where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {r[0]: r[1] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text")).collect()}
    wanted = max(2 * sample_chars / excerpt_chars, 20)
    luck = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for lang, count in counts.items():
        chosen |= (F.col("lang") == lang) & (luck * count < wanted)
    most = F.lit(1)
    few = rows.where(F.col("lang").isin([lang for lang, count in counts.items() if count < wanted]))
    for lang, number in _excerpts_per_text(few, wanted, excerpt_chars).items():
        most = F.when(F.col("lang") == lang, number).otherwise(most)
    # A text is cut into as many sections as it gives excerpts, each from a random place of its section.
    number = F.least(most, F.ceil(F.length("text") / excerpt_chars)).cast("int")
    section = F.floor(F.length("text") / F.col("number"))

    def excerpt(i: Column) -> Column:
        skipped = F.pmod(F.xxhash64(i, "text"), F.greatest(section - excerpt_chars, F.lit(1)))
        # Excerpts may not overlap, or a part of the sample would know another.
        size = F.least(section, F.lit(excerpt_chars)).cast("int")
        return F.substring("text", ((i - 1) * section + skipped + 1).cast("int"), size)

    excerpts = (
        rows.where(chosen)
        .withColumn("number", number)
        .select("lang", F.explode(F.transform(F.sequence(F.lit(1), "number"), excerpt)).alias("part"))
        .distinct()
        .collect()
    )
    parts: dict[str, list[str]] = {lang: [] for lang in sorted(counts)}
    for lang, part in sorted(excerpts, key=lambda r: (r["lang"], crc32(r["part"].encode()))):
        if sum(map(len, parts[lang])) < sample_chars:
            parts[lang].append(part)
    texts = [" ".join(p) for p in parts.values()]
    letters = sorted({c for t in texts for c in t.lower() if c.isalpha()})
    symbols = np.zeros(0x110000, np.int32)
    symbols[[c for c in range(0x110000) if chr(c).isalpha()]] = len(letters) + 1
    symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    samples = [_squeezed(symbols[_code_points(t)]) for t in texts]
    tables = [_phrase_table(s, len(letters) + 2) for s in samples]
    return LanguageModel(list(parts), symbols, tables, _needs(samples, tables, len(letters) + 2))


def _needs(samples: list[np.ndarray], tables: list[PhraseTable], n_symbols: int) -> np.ndarray:
    """Phrases at which a text is as likely of a sample's language as of the one most similar to it."""
    if len(samples) < 2:
        return np.ones(len(samples))
    # Phrases of each sample (row) with each table; with its own, each part is parsed with the rest.
    phrases = _parse(samples, tables)
    for number, sample in enumerate(samples):
        parts = np.array_split(sample, PARTS)
        phrases[number, number] = sum(
            _parse([part], [_phrase_table(np.concatenate(parts[:i] + parts[i + 1 :]), n_symbols)]).sum()
            for i, part in enumerate(parts)
        )
    letters = np.array([len(s) for s in samples])[:, None]
    per_letter = np.where(phrases > 0, phrases / np.maximum(letters, 1), 1.0)
    own = per_letter.diagonal().copy()
    np.fill_diagonal(per_letter, np.inf)
    needs = np.sqrt(own * per_letter.min(axis=0))
    # Between samples of full size the difference is mostly chance, which would decide short texts.
    full = letters[:, 0] > 0.8 * letters.max()
    needs[full] = needs[full].mean()
    return needs / needs.mean()


def _excerpts_per_text(few: DataFrame, wanted: float, excerpt_chars: int) -> dict[str, int]:
    """For each language of few texts, how many excerpts a text gives at most so that all give ``wanted``."""
    texts = F.collect_set(F.struct(F.xxhash64("text"), F.length("text")))
    numbers = {}
    for lang, found in few.groupBy("lang").agg(texts).collect():
        pieces = [-(-length // excerpt_chars) for _, length in found]
        numbers[lang] = 1
        while numbers[lang] < max(pieces) and sum(min(numbers[lang], p) for p in pieces) < wanted:
            numbers[lang] += 1
    return numbers


def _squeezed(symbols: np.ndarray) -> np.ndarray:
    """Without repeats of the symbol for what lies between words."""
    if len(symbols) == 0:
        return symbols
    repeat = (symbols == 0) & (np.append(1, symbols[:-1]) == 0)
    return symbols[~repeat]


def count_phrases(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs in each language, and whether it has a letter."""
    coded = [_squeezed(model.symbols[_code_points(t)]) for t in texts]
    return _parse(coded, model.tables), np.array([bool(c.any()) for c in coded], bool)


def _parse(coded: list[np.ndarray], tables: list[PhraseTable]) -> np.ndarray:
    """Phrases that each text, given as symbols, needs with each table."""
    windows = np.array([-(-len(c) // WINDOW) for c in coded], np.int64)
    # Windows are padded with what lies between words, so padding costs all languages alike.
    grid = np.zeros((int(windows.sum()), WINDOW), np.int32)
    row = 0
    for symbols, n in zip(coded, windows):
        grid[row : row + n].ravel()[: len(symbols)] = symbols
        row += n
    steps = np.ascontiguousarray(grid.T)
    owner = np.repeat(np.arange(len(coded)), windows)
    counts = np.zeros((len(coded), len(tables)))
    for number, table in enumerate(tables):
        state = np.zeros(len(grid), np.int32)
        phrases = np.zeros(len(grid), np.int32)
        for symbol in steps:
            row = table.first[state + table.high[symbol]]
            state = table.second[row + table.low[symbol]]
            phrases += state >> 30
            state &= NEW_PHRASE - 1
        counts[:, number] = np.bincount(owner, phrases, len(coded))
    return counts


def identify(
    docs: DataFrame, model: LanguageModel, pred_col: str = "lang_pred", score_col: str = "lang_score"
) -> DataFrame:
    """Add the language and its score to ``docs``, judged by the whole ``text`` alone.

    Columns of ``docs`` that already have these names are replaced.

    Phrases are counted in relation to how many the language's sample usually takes.
    The score is the winner's share if every phrase more than another language
    needs makes that language e times less likely. A text that is null or has
    no letter, or any text if no language was learnt, gets ``und`` and 0. Of
    languages that need equally many phrases, the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pd.Series) -> pd.DataFrame:
        learnt = shared.value
        counts, known = count_phrases([t or "" for t in texts], learnt)
        if not learnt.languages:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
        counts /= learnt.needs
        likely = np.exp(counts.min(axis=1, keepdims=True) - counts)
        names = np.array(learnt.languages, object)[counts.argmin(axis=1)]
        return pd.DataFrame(
            {"lang": np.where(known, names, UNKNOWN), "score": np.where(known, 1 / likely.sum(axis=1), 0.0)}
        )

    def in_pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            # A few million letters at a time bound the memory, however long the texts are.
            piece = (texts.str.len().fillna(0).cumsum() // 2_000_000).to_numpy()
            yield pd.concat([judge(part) for _, part in texts.groupby(piece)] or [judge(texts)], ignore_index=True)

    found = F.pandas_udf(in_pieces, T.StructType().add("lang", "string").add("score", "double"))
    return docs.withColumn("_found", found("text")).select(
        *(c for c in docs.columns if c not in (pred_col, score_col)),
        F.col("_found.lang").alias(pred_col),
        F.col("_found.score").alias(score_col),
    )


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each of the ``documents``, learnt from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )
