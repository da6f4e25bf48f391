"""SentencePiece encoding and decoding using streaming Viterbi search.

The encoder finds the best path through a text's piece lattice and buffers only the undecided part of that lattice.
The lookback of any future piece is bounded by the maximum piece length, so once the best paths to all possible start
positions converge at one boundary, the ids before it are final and are flushed from the window.

In a unigram model, the best path maximises the sum of piece scores. BPE scores are merge priorities and are not
additive. However, BPE produces a piece sequence if and only if it produces each adjacent pair from that pair's own
characters. Transitions are therefore restricted to such pairs, and the single surviving path yields exactly the ids
the model was trained with. Text is normalised first if the model requires it; otherwise decoding reproduces the
input exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from filmlake.llm.tasks import BoundedCache, slice_batches
from filmlake.llm.tokens import ID_BYTES, pack_ids

# SentencePiece's whitespace marker and the text it emits when decoding an unknown id.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

_UNKNOWN_PENALTY = 10.0
_STEP_CACHE_SIZE = 2**20
_SPACED_WORD = re.compile(" *+[^ ]+| +")
_WORD_END = re.compile(r"(?<=[^ ]) |\Z")
_CHARACTERS_PER_BATCH = 2**14
# Probe text that any normaliser would modify.
_NORMALIZATION_PROBE_TEXT = (
    " Two  Words\t\N{LATIN SMALL LIGATURE FI} ée\N{COMBINING ACUTE ACCENT} "
)


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece lookup tables: (id, score) by piece, decoded bytes by id, and the byte-fallback and unknown ids.

    ``merges`` is true when the scores are BPE merge priorities, which are integers. ``normalizer`` holds the
    serialised model if its normalisation does more than prepend a space.
    """

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool = False
    normalizer: bytes | None = None

    @staticmethod
    def read(model_file: str) -> Vocabulary:
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        pieces, surfaces, byte_ids = {}, [], {}
        for piece_id in range(model.vocab_size()):
            text = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surface = bytes([int(text.strip("<>"), 16)])
                byte_ids[surface[0]] = piece_id
            elif model.is_unknown(piece_id):
                surface = UNKNOWN_TEXT.encode()
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surface = b""
            else:
                surface = text.encode()
                pieces[text] = piece_id, model.get_score(piece_id)
            surfaces.append(surface)
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        normalizer = (
            None
            if _normalize(model, _NORMALIZATION_PROBE_TEXT)
            == " " + _NORMALIZATION_PROBE_TEXT
            else model.serialized_model_proto()
        )
        return Vocabulary(
            pieces, surfaces, byte_ids, model.unk_id(), is_bpe, normalizer
        )


def _normalize(model: SentencePieceProcessor, text: str) -> str:
    return model.normalize(text).replace(SPACE_MARK, " ")


@dataclass(slots=True)
class _Edge:
    """A lattice edge for one piece. ``back`` is the negative character offset from its end to its start.

    For BPE models, ``stages`` records (first symbol, last symbol, merge priority) before each merge within the
    piece, and ``follows`` caches whether the transition from each preceding piece is valid.
    """

    back: int
    score: float
    ids: bytes
    text: str
    stages: tuple[tuple[str, str, float], ...]
    follows: dict[str, bool] = field(default_factory=dict)


class StreamingViterbi:
    """Finds the best segmentation of a character stream, breaking ties in favour of the longer final piece.

    Lattice edges come from an automaton whose state is the longest input suffix that is a prefix of some piece.
    BPE allows exactly one edge per position, so the single-character edge is used when no longer piece is valid.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._beginnings = {
            piece[:end] for piece in vocabulary.pieces for end in range(len(piece) + 1)
        }
        self._scores = {text: score for text, (_, score) in vocabulary.pieces.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._edges = BoundedCache(self._edge, size=2**16)
        self._moves = BoundedCache(self._move, size=2**17)
        self._start = _Edge(0, 0.0, b"", "", ())
        self._known_steps = 0
        self.longest_piece = max(map(len, vocabulary.pieces))

    def commits(self, characters: Iterable[str]) -> Iterator[bytes]:
        """Yield chunks of ids in `pack_ids` format as they become final.

        Backtracking runs whenever the window exceeds the maximum piece length. Within a run of one repeated character,
        paths may not converge until the run ends; the window then grows, and backtracking runs each time it doubles.
        """
        transitions = self._moves
        window_size = self.longest_piece
        is_bpe = self._vocabulary.merges
        state = ""
        scores = [0.0]
        best_edges = [self._start]
        for character in characters:
            state, edges = transitions[state + character]
            if is_bpe:
                for edge in edges:
                    if edge.back == -1:
                        break
                    is_valid = edge.follows.get(best_edges[edge.back].text)
                    if (
                        is_valid
                        or is_valid is None
                        and self._learn_step(best_edges[edge.back], edge)
                    ):
                        break
            else:
                edge = _best_edge(edges, scores)
                scores.append(scores[edge.back] + edge.score)
            best_edges.append(edge)
            if len(best_edges) > window_size:
                boundary = _find_convergence_point(best_edges, len(state))
                yield _backtrack(boundary, best_edges)
                del best_edges[:boundary], scores[: -self.longest_piece]
                window_size = max(self.longest_piece, 2 * len(best_edges))
        yield _backtrack(len(best_edges) - 1, best_edges)

    def _move(self, text: str) -> tuple[str, tuple[_Edge, ...]]:
        """Return the next state and the matching suffix edges, longest first. The last character always has an edge."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        edges = tuple(
            self._edges[suffix]
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        )
        return next(suffix for suffix in suffixes if suffix in self._beginnings), edges

    def _edge(self, text: str) -> _Edge:
        vocabulary = self._vocabulary
        if text in vocabulary.pieces:
            ids = [vocabulary.pieces[text][0]]
        elif vocabulary.byte_ids:
            ids = [vocabulary.byte_ids[byte] for byte in text.encode()]
        else:
            ids = [vocabulary.unknown_id]
        stages = tuple(self._stages(text)) if vocabulary.merges else ()
        return _Edge(
            -len(text),
            self._scores.get(text, self._unknown_score),
            pack_ids(ids),
            text,
            stages,
        )

    def _stages(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Yield BPE merge stages by priority, leftmost first on ties. The last stage has no merge and priority -inf."""
        symbols = list(text)
        while True:
            priorities = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-math.inf)
            yield symbols[0], symbols[-1], max_priority
            if max_priority == -math.inf:
                return
            merge_index = priorities.index(max_priority)
            symbols[merge_index] += symbols.pop(merge_index + 1)

    def _learn_step(self, prev_edge: _Edge, edge: _Edge) -> bool:
        self._known_steps += 1
        if self._known_steps % _STEP_CACHE_SIZE == 0:
            self._moves.clear()
            self._edges.clear()
        is_valid = edge.follows[prev_edge.text] = edge.stages[-1][
            0
        ] == edge.text and self._stay_apart(prev_edge, edge)
        return is_valid

    def _stay_apart(self, left: _Edge, right: _Edge) -> bool:
        """Return whether both pieces finish merging, in priority order, before any cross-boundary merge applies."""
        left_index = right_index = 0
        while left_index < len(left.stages):
            _, last_symbol, left_priority = left.stages[left_index]
            first_symbol, _, right_priority = right.stages[right_index]
            boundary_priority = self._scores.get(last_symbol + first_symbol, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority >= right_priority:
                left_index += 1
            else:
                right_index += 1
        return True


def _best_edge(edges: Iterable[_Edge], scores: list[float]) -> _Edge:
    return max(edges, key=lambda edge: scores[edge.back] + edge.score)


def _find_convergence_point(best_edges: list[_Edge], lookback: int) -> int:
    """Return the last boundary shared by the best paths to all positions where a future piece could start."""
    survivors = set(range(len(best_edges) - 1 - lookback, len(best_edges)))
    position = len(best_edges) - 1
    while len(survivors) > 1:
        if position in survivors:
            survivors.remove(position)
            survivors.add(position + best_edges[position].back)
        position -= 1
    return survivors.pop()


def _backtrack(position: int, best_edges: list[_Edge]) -> bytes:
    ids = []
    while position:
        ids.append(best_edges[position].ids)
        position += best_edges[position].back
    return b"".join(ids[::-1])


def iter_word_batches(
    text: str, chars_per_batch: int = _CHARACTERS_PER_BATCH
) -> Iterator[list[str]]:
    """Yield all words with their leading spaces, in batches of about ``chars_per_batch`` characters."""
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + chars_per_batch).start()
        yield _SPACED_WORD.findall(text, start, end)
        start = end


class _Codec:
    """Encodes and decodes Arrow columns.

    If no piece spans two words, all paths converge at every word boundary, so search results are cached per word.
    """

    def __init__(self, vocabulary: Vocabulary):
        viterbi = StreamingViterbi(vocabulary)
        self._search = lambda text: b"".join(viterbi.commits(text))
        self._words = (
            None
            if any(" " in piece.lstrip(" ") for piece in vocabulary.pieces)
            else BoundedCache(self._search)
        )
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self._unknown_id = vocabulary.unknown_id
        self._has_bytes = bool(vocabulary.byte_ids)
        self._normalizer = (
            SentencePieceProcessor(model_proto=vocabulary.normalizer)
            if vocabulary.normalizer
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = [self._encode(text) if text else b"" for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // ID_BYTES
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), "<i4"), mask=texts.is_null()
        )

    def _encode(self, text: str) -> bytes:
        text = (
            " " + text
            if self._normalizer is None
            else _normalize(self._normalizer, text)
        )
        if self._words is None:
            encoded = self._search(text)
        else:
            encoded = b"".join(
                [
                    b"".join(map(self._words.__getitem__, words))
                    for words in iter_word_batches(text)
                ]
            )
        if self._has_bytes:
            return encoded
        ids = np.frombuffer(encoded, "<i4")
        return ids[
            (ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)
        ].tobytes()

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
                flat_ids,
                self._unknown_id,
            )
        )
        offsets = np.concatenate(
            [[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=ids.is_null()), b""
        ).to_pylist()
        texts = [
            None if text is None else text.removeprefix(b" ").decode(errors="replace")
            for text in joined
        ]
        return pa.array(texts, pa.string())


def encode(
    docs_df: DataFrame,
    model_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row, returning its id, token ``ids`` and a ``round_trip`` flag for whether they decode to the input.

    A space is prepended before encoding, as in SentencePiece. Out-of-vocabulary characters fall back to byte ids;
    in a model without byte fallback, each run of them becomes a single unknown id. Only unknown ids and
    normalisation can break the round trip. Without a normaliser, a literal `SPACE_MARK` is treated as out of
    vocabulary, whereas the sentencepiece library would convert it to a space.
    Empty text yields no ids and null text yields null. Rows are encoded independently; other columns are ignored.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return {
            "ids": ids,
            "round_trip": pc.equal(codec.decode(ids), texts).fill_null(True),
        }

    input_df = docs_df.select(id_column, text_column)
    return _apply_codec(
        input_df, model_file, encode_batch, "ids array<int>, round_trip boolean"
    )


def decode(
    encoded_df: DataFrame,
    model_file: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row, returning its id and ``text``. Control ids emit no text, and a null array decodes to null.

    Null or out-of-vocabulary ids are treated as the unknown id, and invalid UTF-8 is replaced with U+FFFD.
    """
    input_df = encoded_df.select(id_column, col(ids_column).try_cast("array<int>"))
    return _apply_codec(
        input_df,
        model_file,
        lambda codec, ids: {"text": codec.decode(ids)},
        "text string",
    )


def _apply_codec(
    df: DataFrame,
    model_file: str,
    convert: Callable[[_Codec, pa.Array], dict],
    result_schema: str,
) -> DataFrame:
    """Return the first column of ``df`` along with the result of applying ``convert`` to the second.

    The codec is cached on the broadcast value, so later tasks on the same worker reuse its cached lattice
    transitions and word encodings.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"vocabulary": vars(Vocabulary.read(model_file))}
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if "codec" not in (worker_state := broadcast.value):
                worker_state["codec"] = _Codec(Vocabulary(**worker_state["vocabulary"]))
            yield pa.record_batch(
                {"id": batch["id"], **convert(worker_state["codec"], batch["value"])}
            )

    converted_df = df.toDF("id", "value").mapInArrow(
        process_partition, f"id {df.dtypes[0][1]}, {result_schema}"
    )
    return converted_df.withColumnRenamed("id", df.columns[0])
