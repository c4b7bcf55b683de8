"""Segment words into SentencePiece pieces natively in Spark, using joins and a Viterbi fold.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The
matches are the edges of the word's lattice, and ``aggregate`` folds them into the best path.

For a unigram model, the cost of a path is the negated sum of its piece scores. BPE has no additive
cost: it applies the best-ranked merge first, breaking ties by leftmost position. Its segmentation
is therefore the path whose merges, sorted by rank and position, are lexicographically smallest.
Extending paths preserves that ordering, so the same fold handles both model types.

Single characters are excluded from the fold, which halves its work. The cost of a longer piece is
relative to that of its characters, and characters not covered by the best path are added afterwards.
"""

import json
import math
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.workspace import get_task_count

SPACE_MARK = "▁"

# A path is a sorted array of bit-packed (rank, start, size, id) keys. Merge keys have a rank and a
# start. Piece keys use a reserved rank that sorts after all merges, and a sentinel ends the path.
_SIZE_SHIFT = 20
_START_SHIFT = 32
_RANK_SHIFT = 44
_PIECE_KEY_BASE = (2**19 - 2) << _RANK_SHIFT
_END_OF_PATH_KEY = 2**63 - 1
_ID_MASK = 2**_SIZE_SHIFT - 1
MAX_WORD_LENGTH = 2**12 - 1

_NORMALISATION_PROBE = " A  ﬁ\té\n"
_CHARACTERS_PER_TASK = 150_000


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with its whitespace markers replaced by plain spaces.

    ``surfaces`` holds the bytes each id decodes to, and ``scores`` holds the score of each id that
    can match text. An out-of-vocabulary character falls back to its UTF-8 bytes, offset by
    ``first_byte_id``, or to ``unknown_id`` if the model has no byte pieces.
    """

    surfaces: tuple[bytes, ...]
    scores: dict[int, float]
    is_bpe: bool
    unknown_id: int = 0
    first_byte_id: int | None = None

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a model file. Its normaliser must prepend one space and change nothing else."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        probe = _NORMALISATION_PROBE
        if processor.normalize(probe).replace(SPACE_MARK, " ") != f" {probe}":
            raise ValueError(
                f"{path} normalises text, so that decoding could not restore it"
            )

        surfaces, scores, byte_ids = [], {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                scores[piece_id] = processor.get_score(piece_id)
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        # BPE scores are negated ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        return cls(
            tuple(surfaces),
            scores,
            is_bpe,
            processor.unk_id(),
            min(byte_ids, default=None),
        )

    def pieces(self) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces that can match text."""
        return {self.surfaces[piece_id].decode(): piece_id for piece_id in self.scores}


def _compute_merge_keys(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the keys of the BPE merges that build a piece, or None if the piece is unreachable.

    A merge that outranks the merge that enabled it is applied immediately. Its key sorts directly
    before the enabling merge's key, and its own rank breaks ties with other immediate merges.
    """
    bounds = list(range(len(piece) + 1))
    keys = []
    last_key = 0
    tiebreak = 0
    while len(bounds) > 2:
        pairs = (
            (piece[left:right], left, mid)
            for left, mid, right in zip(bounds, bounds[1:], bounds[2:])
        )
        candidates = [
            (ranks[pair], start, mid) for pair, start, mid in pairs if pair in ranks
        ]
        if not candidates:
            return None
        rank, start, mid = min(candidates)
        bounds.remove(mid)
        if (key := rank << _RANK_SHIFT | start << _START_SHIFT) >= last_key:
            last_key, tiebreak = key, 0
        else:
            tiebreak = max(tiebreak, rank + 1)
            key = last_key - (1 << _START_SHIFT) + tiebreak
        keys.append(key)
    return keys


def _build_piece_table(model: PieceModel) -> pa.Table:
    """Build a table of the ``cost`` and ``keys`` each piece adds to a path when it starts at 0."""
    pieces = model.pieces()
    scores = {piece: model.scores[piece_id] for piece, piece_id in pieces.items()}
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    # SentencePiece's penalty for an out-of-vocabulary character.
    unknown_score = min(scores.values()) - 10

    rows = []
    for piece, piece_id in pieces.items():
        if model.is_bpe:
            cost = 0.0
            merge_keys = _compute_merge_keys(piece, ranks)
        else:
            cost = (
                sum(scores.get(char, unknown_score) for char in piece) - scores[piece]
            )
            merge_keys = []
        if merge_keys is not None:
            keys = [*merge_keys, _PIECE_KEY_BASE | len(piece) << _SIZE_SHIFT | piece_id]
            rows.append({"piece": piece, "cost": cost, "keys": keys})
    return pa.Table.from_pylist(rows)


def _build_lattices(
    words: DataFrame, pieces: DataFrame, max_piece_length: int
) -> DataFrame:
    """Collect each word's multi-character piece matches as ``edges``, sorted by end position."""
    end, size = F.col("end"), F.col("size")
    shift = F.shiftleft((end - size).cast("long"), _START_SHIFT)
    edge = F.struct(
        end, (end - size).alias("start"), shift.alias("shift"), "cost", "keys"
    )
    sizes = F.sequence(F.least(end, F.lit(max_piece_length)), F.least(end, F.lit(2)))
    return (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("size", F.explode(sizes))
        .withColumn("piece", F.substring("word", end - size + 1, size))
        .join(F.broadcast(pieces), "piece", "left")
        # Keep the first character's row so that words without edges are not dropped.
        .filter(F.isnotnull("keys") | (end == 1))
        .groupBy(words.columns)
        .agg(F.sort_array(F.collect_list(F.when(size > 1, edge))).alias("edges"))
    )


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays without ``concat``, which is slower inside a higher-order function."""
    return F.flatten(F.array(*arrays))


def _best_path_keys(edges: Column) -> Column:
    """Return the best path's piece keys. The accumulator holds the best path to each position."""

    def relax_edge(paths: Column, edge: Column) -> Column:
        num_paths = F.size(paths)
        last_path = paths[num_paths - 1]
        source_path = paths[F.least(edge["start"], num_paths - 1)]
        keys = F.transform(edge["keys"], lambda key: key + edge["shift"])
        candidate_path = F.struct(
            (source_path["cost"] + edge["cost"]).alias("cost"),
            F.sort_array(_concat_arrays(source_path["keys"], keys)).alias("keys"),
        )
        paths_before_end = (
            F.when(num_paths == edge["end"], paths)
            .when(num_paths > edge["end"], F.slice(paths, 1, edge["end"]))
            .otherwise(
                _concat_arrays(
                    paths, F.array_repeat(last_path, edge["end"] - num_paths)
                )
            )
        )
        return _concat_arrays(
            paths_before_end, F.array(F.least(last_path, candidate_path))
        )

    initial_paths = F.array(F.struct(F.lit(0.0), F.array(F.lit(_END_OF_PATH_KEY))))
    paths = F.aggregate(
        edges,
        initial_paths.cast("array<struct<cost: double, keys: array<long>>>"),
        relax_edge,
    )
    best_keys = F.element_at(paths, -1)["keys"]
    return F.filter(
        best_keys, lambda key: key.between(_PIECE_KEY_BASE, _END_OF_PATH_KEY - 1)
    )


def _extract_key_field(key: Column, shift: int) -> Column:
    return F.shiftright(key, shift).bitwiseAND(MAX_WORD_LENGTH)


def _byte_fallback_ids(character: Column, model: PieceModel) -> Column:
    if model.first_byte_id is None:
        return F.array(F.lit(model.unknown_id))
    utf8_bytes = character.cast("binary")
    byte_at = lambda pos: F.conv(
        F.hex(F.substring(utf8_bytes, pos, F.lit(1))), 16, 10
    ).cast("int")
    positions = F.sequence(F.lit(1), F.length(utf8_bytes))
    return F.transform(positions, lambda pos: byte_at(pos) + model.first_byte_id)


def _word_piece_ids(word: Column, piece_keys: Column, model: PieceModel) -> Column:
    """Return the ids of a word's selected pieces and of any characters they do not cover."""
    single_char_ids = {
        piece: [piece_id]
        for piece, piece_id in model.pieces().items()
        if len(piece) == 1
    }
    ids_by_character = F.from_json(
        F.lit(json.dumps(single_char_ids)), "map<string, array<int>>"
    )

    def key_to_positions(key: Column) -> Column:
        start = _extract_key_field(key, _START_SHIFT)
        return F.sequence(start, start + _extract_key_field(key, _SIZE_SHIFT) - 1)

    def key_to_ids(key: Column) -> Column:
        character = F.substring(
            word, _extract_key_field(key, _START_SHIFT) + 1, F.lit(1)
        )
        return F.coalesce(
            F.when(
                _extract_key_field(key, _SIZE_SHIFT) > 0,
                F.array(key.bitwiseAND(_ID_MASK).cast("int")),
            ),
            F.try_element_at(ids_by_character, character),
            _byte_fallback_ids(character, model),
        )

    all_positions = F.sequence(F.lit(0), F.length(word).cast("long") - 1)
    uncovered_positions = F.array_except(
        all_positions, F.flatten(F.transform(piece_keys, key_to_positions))
    )
    char_keys = F.transform(
        uncovered_positions,
        lambda pos: _PIECE_KEY_BASE + F.shiftleft(pos, _START_SHIFT),
    )
    return F.flatten(
        F.transform(F.sort_array(_concat_arrays(piece_keys, char_keys)), key_to_ids)
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add a column of piece ``ids``. ``word`` values must be distinct and 1 to 4095 characters long.

    Words are repartitioned before their edges are generated, so only the words are shuffled. The
    piece table is broadcast because its size depends on the vocabulary, not the corpus.
    """
    spark = words.sparkSession
    piece_table = _build_piece_table(model)
    max_piece_length = max(map(len, piece_table["piece"].to_pylist()))
    total_chars = words.select(F.sum(F.length("word"))).first()[0] or 0
    num_partitions = max(
        get_task_count(spark), math.ceil(total_chars / _CHARACTERS_PER_TASK)
    )
    lattices = _build_lattices(
        words.repartition(num_partitions, "word"),
        spark.createDataFrame(piece_table),
        max_piece_length,
    )
    ids = _word_piece_ids(F.col("word"), F.col("pieces"), model).alias("ids")
    return lattices.withColumn("pieces", _best_path_keys(F.col("edges"))).select(
        *words.columns, ids
    )
