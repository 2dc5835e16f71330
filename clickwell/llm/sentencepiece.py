"""SentencePiece encoding and decoding with work shared between words.

Pieces never reach across the start of a word, so each distinct word of a
batch is encoded once. The words are sorted, which puts them in the order in
which a depth-first walk visits their trie: a word continues from the state
that the walk reached at the last letter it shares with the word before.

The state at a letter is the last piece of the best segmentation up to there.
In a unigram model that is the one with the highest sum of scores, found by the
Viterbi algorithm. In a byte-pair model the best segmentation is the one that its merges produce,
and it is the only one in which every two neighbouring pieces are stable: no
earlier merge would join them. So a piece extends the segmentation before it
if the two are stable, and the result is the same as that of merging.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from clickwell.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
# Words with the space before them; runs of spaces stay with the word after them.
WORDS = r" ?[^ \n]+|\n| {2,}[^ \n]*| "
# A word of letters may end before a stop, if no piece joins the two.
LETTERS_BEFORE_STOP = r" ?[^\W\d_]+(?=[.,])|"
BATCH_CHARS = 8_000_000
# In a unigram model an unknown letter scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


@dataclass
class PieceModel:
    """A byte-pair or unigram SentencePiece model, from the bytes of its file.

    The model must leave texts as they are but for a space before them, have
    bytes for unknown letters, and no pieces of the user's own or that reach into
    the next word. Any other raises a ``ValueError``, as its ids would be wrong.
    """

    content: bytes

    def __post_init__(self) -> None:
        model = model_format.ModelProto.FromString(self.content)
        trained, normal = model.trainer_spec, model.normalizer_spec
        self.is_unigram = trained.model_type == trained.UNIGRAM
        if not self.is_unigram and trained.model_type != trained.BPE:
            raise ValueError("only byte-pair and unigram models can be used")
        if (
            normal.precompiled_charsmap
            or normal.remove_extra_whitespaces
            or not (normal.add_dummy_prefix and normal.escape_whitespaces)
            or trained.treat_whitespace_as_suffix
        ):
            raise ValueError("the model changes texts before it encodes them")
        if not trained.byte_fallback or any(p.type == p.USER_DEFINED for p in model.pieces):
            raise ValueError("the model needs byte pieces and may have no user-defined ones")
        if self.is_unigram and any(re.search(f"[^{MARK}]{MARK}|.\n|\n.", p.piece) for p in model.pieces):
            raise ValueError("the model has pieces that reach into the next word")

    def __getstate__(self) -> dict:
        return {"content": self.content, "is_unigram": self.is_unigram}

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        """The text of each piece, with spaces for marks; control pieces have none."""
        sp = self.processor
        return [
            bytes([int(sp.id_to_piece(i)[1:-1], 16)])
            if sp.is_byte(i)
            else b"" if sp.is_control(i) or sp.is_unknown(i)
            else sp.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(sp.get_piece_size())
        ]

    @cached_property
    def byte_ids(self) -> list[int]:
        return [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    @cached_property
    def ids(self) -> dict[str, int]:
        """Ids of the pieces that merging can produce in a word with at most one space, at its start."""
        sp = self.processor
        ids = {
            sp.id_to_piece(i).replace(MARK, " "): i
            for i in range(sp.get_piece_size())
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
        }
        return {piece: i for piece, i in ids.items() if piece.count(" ") < 2}

    @cached_property
    def words(self) -> re.Pattern[str]:
        joins = any(a.isalpha() and b in ".," for piece in self.ids for a, b in zip(piece, piece[1:]))
        return re.compile(WORDS if joins else LETTERS_BEFORE_STOP + WORDS)

    @cached_property
    def merges(self) -> dict[str, tuple[float, str, str]]:
        """For each piece its rank among merges and the two parts it is merged from; letters have rank -1."""
        ranks = {p: -self.processor.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        merges = {p: (-1.0, "", "") for p in self.ids if len(p) == 1}
        for piece, rank in sorted(ranks.items(), key=lambda item: item[1]):
            parts = list(piece)
            while len(parts) > 2:
                best, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if best >= rank:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 2 and parts[0] in merges and parts[1] in merges:
                merges[piece] = (rank, *parts)
        return merges

    @cached_property
    def lengths(self) -> dict[str, tuple[int, ...]]:
        """For each possible last four letters, the lengths of the pieces that end so, longest first."""
        lengths: dict[str, set[int]] = {}
        for piece in self.merges:
            if len(piece) > 3:
                lengths.setdefault(piece[-4:], set()).add(len(piece))
        return {ending: (*sorted(found, reverse=True), 3, 2, 1) for ending, found in lengths.items()}

    def is_stable(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces side by side.

        Going back in time, the piece merged last is taken apart again; the two
        parts that then meet must not merge before that piece was made. Of
        equal merges the left one comes first.
        """
        merges = self.merges
        limit = float("inf")
        while True:
            joined = merges.get(left + right)
            if joined and joined[0] < limit:
                return False
            left_merge, right_merge = merges[left], merges[right]
            if left_merge[0] < 0 and right_merge[0] < 0:
                return True
            if left_merge[0] > right_merge[0]:
                limit, left = left_merge[0], left_merge[2]
            else:
                limit, right = right_merge[0] + 0.5, right_merge[1]

    def _extend_by_merges(self) -> Callable[[str, list[str | None]], None]:
        """A function that adds the last pieces at the letters of a word that have none yet."""
        merges, is_stable, lengths = self.merges, self.is_stable, self.lengths
        stable: dict[tuple[str, str], bool] = {}

        def extend(word: str, last: list[str | None]) -> None:
            for end in range(len(last), len(word) + 1):
                piece = None
                if word[end - 1] in merges:
                    for length in lengths.get(word[end - 4 : end] if end > 3 else "", (3, 2, 1)):
                        if length > end:
                            continue
                        piece = word[end - length : end]
                        if piece in merges:
                            left = last[end - length]
                            if left is None:
                                break
                            pair = left, piece
                            if pair not in stable:
                                stable[pair] = is_stable(left, piece)
                            if stable[pair]:
                                break
                last.append(piece)

        return extend

    def _extend_by_scores(self) -> Callable[[str, list[str | None]], None]:
        """The same for a unigram model: the last pieces of the segmentations with the highest scores."""
        scores = {piece: self.processor.get_score(i) for piece, i in self.ids.items()}
        unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        longest = max(map(len, scores), default=0)
        # The highest score of the word up to each letter; of equal scores the longer last piece wins.
        best = [0.0]

        def extend(word: str, last: list[str | None]) -> None:
            del best[len(last) :]
            for end in range(len(last), len(word) + 1):
                top, found = float("-inf"), None
                for start in range(max(end - longest, 0), end):
                    piece = word[start:end]
                    score = scores.get(piece)
                    if score is not None and best[start] + score > top:
                        top, found = best[start] + score, piece
                if word[end - 1] not in scores and best[end - 1] + unknown > top:
                    top, found = best[end - 1] + unknown, None
                best.append(top)
                last.append(found)

        return extend

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word, as the bytes of 32-bit numbers."""
        ids = self.ids
        extend = self._extend_by_scores() if self.is_unigram else self._extend_by_merges()
        encoded: dict[str, bytes] = {}
        # What ends at each letter of the current word: the last piece, or none for an unknown letter.
        last: list[str | None] = [None]
        before = ""
        for word in sorted(words):
            if word.startswith("  "):
                # The library puts a space before the text, which is the first of these.
                encoded[word] = np.array(self.processor.encode(word[1:]), "<i4").tobytes()
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            extend(word, last)
            found: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                if piece is None:
                    found += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                    end -= 1
                else:
                    found.append(ids[piece])
                    end -= len(piece)
            encoded[word] = array("i", found[::-1]).tobytes()
            before = word
        return encoded

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, the same as the SentencePiece library gives.

        The library rounds sums of scores along a text, so with a unigram model it
        may choose otherwise between segmentations whose scores are all but equal.
        """
        # Texts are kept as the numbers of their words, which take far less memory than the words.
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        split = [
            array("i", map(numbers.__getitem__, self.words.findall(" " + t.replace(MARK, " ")) if t else ()))
            for t in texts
        ]
        encoded = self.encode_words(numbers)
        by_number = [encoded[word] for word in numbers]
        return [np.frombuffer(b"".join(map(by_number.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.piece_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


def load_model(path: str | None = None) -> PieceModel:
    """The model in the file ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return PieceModel(file.read())


def encode(docs: DataFrame, model: PieceModel, *also: str) -> DataFrame:
    """``doc_id``, the columns ``also``, ``ids`` and ``restored`` of every row of ``docs``.

    ``ids`` are those of the whole ``text``: null for a null text, none for an
    empty one. ``restored`` says whether decoding them gives the text back; a
    text that holds the mark U+2581 itself comes back with a space instead.
    Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = ["doc_id", *also]
    ids_type = pa.list_(pa.int32())

    def pieces(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
        piece, size = [], 0
        for text in texts:
            piece.append(text)
            size += len(text or "")
            if size >= BATCH_CHARS:
                yield piece
                piece, size = [], 0
        if piece:
            yield piece

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = shared.value
        for batch in batches:
            at = 0
            for texts in pieces(text.as_py() for text in batch.column("text")):
                found = learnt.encode([t or "" for t in texts])
                missing = np.array([t is None for t in texts], bool)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(ends, mask=np.append(missing, False)), pa.array(np.concatenate(found))
                ).cast(ids_type)
                restored = [t is None or learnt.decode(i) == t for t, i in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(texts)) for c in kept), ids, pa.array(restored, pa.bool_())],
                    [*kept, "ids", "restored"],
                )
                at += len(texts)

    schema = T.StructType(
        [*(docs.schema[c] for c in kept), T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())]
    )
    return docs.select(*kept, "text").mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``text`` for rows of ``doc_id`` and ``ids``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = shared.value
        for batch in batches:
            texts = [None if i.as_py() is None else learnt.decode(i.values.to_numpy()) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"]
            )

    schema = T.StructType([encoded.schema["doc_id"], T.StructField("text", T.StringType())])
    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, schema)


def token_ids_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the ``documents``."""
    return encode(read_table(spark, tables_dir, "documents"), load_model())
