"""Optimal segmentation of words into subword pieces, using DataFrame operations that run in the JVM.

Joining a word's substrings to the piece table produces the edges of its lattice. The edges are grouped by
word, and ``aggregate`` runs the Viterbi algorithm over the word's positions.

For a unigram model, the best path is the one with the highest score. A BPE model's scores only define the
merge order, so a transition between two pieces is invalid if a merge across their boundary would apply
before both are complete. Exactly one valid path remains, and it matches the output of standard BPE merging
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.expressions import let
from candlemill.llm.piece_model import PieceModel
from candlemill.session import get_shuffle_partitions

_PIECES_SCHEMA = (
    "piece string, id int, score float, left array<float>, right array<float>"
)
_PATH_TYPE = "struct<score: double, ids: array<int>, right: array<float>>"

# Target number of words per task. LATTICE_SETTINGS avoids the sort-based aggregation fallback at this size.
WORDS_PER_TASK = 5_000
LATTICE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2 * WORDS_PER_TASK)
}

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``word`` with its token ``ids``. Words must be distinct and non-empty.

    Only the words are shuffled, never their edges. The piece table is broadcast, since its size depends
    only on the model.
    """
    pieces = model.pieces()
    pieces_table = pa.Table.from_pylist([piece._asdict() for piece in pieces])
    pieces_df = words.sparkSession.createDataFrame(pieces_table, _PIECES_SCHEMA)
    max_piece_length = max(len(piece.piece) for piece in pieces)
    unknown_score = min(piece.score for piece in pieces) - _UNKNOWN_PENALTY

    start = F.col("start")
    end = F.col("end")
    n_chars = F.length("word")
    n_partitions = max(
        get_shuffle_partitions(words.sparkSession), words.count() // WORDS_PER_TASK
    )
    substrings = (
        words.repartition(n_partitions, "word")
        .select("word", F.explode(F.sequence(F.lit(1), n_chars)).alias("end"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(end - max_piece_length, F.lit(0)), end - 1)
            ),
        )
        .withColumn("piece", F.substring("word", start + 1, end - start))
    )
    default_side_scores = F.array(F.lit(math.inf).cast("float"))
    edge = F.struct(
        end,
        start,
        # An out-of-vocabulary character is also an edge. Its id is its negated position, for byte fallback.
        F.coalesce("id", -end).alias("id"),
        F.coalesce("score", F.lit(unknown_score).cast("float")).alias("score"),
        *(
            F.coalesce(side, default_side_scores).alias(side)
            for side in ("left", "right")
        ),
    )
    lattices = (
        substrings.join(F.broadcast(pieces_df), "piece", "left")
        .filter(F.col("id").isNotNull() | (end - start == 1))
        # Exploding builds the edge in generated code. Inside the aggregate it would be interpreted.
        .select("word", F.explode(F.array(edge)).alias("edge"))
        .groupBy("word")
        .agg(F.collect_list("edge").alias("edges"))
    )
    path = let(F.sort_array("edges"), _unigram_path if model.is_unigram else _bpe_path)
    return lattices.select(
        "word",
        _apply_byte_fallback(path, F.col("word"), model.first_byte_id).alias("ids"),
    )


def _viterbi(edges: Column, relax: Callable[[Column, Column], Column]) -> Column:
    """Return the token ids on the best path. ``edges`` must be sorted by end position, then longest first.

    The accumulator holds the best path to each position reached so far.
    """
    initial_paths = F.array(
        _path_struct(F.lit(0.0), F.array(), F.array()).cast(_PATH_TYPE)
    )
    return F.element_at(F.aggregate(edges, initial_paths, relax), -1).ids


def _unigram_path(edges: Column) -> Column:
    def relax(paths: Column, edge: Column) -> Column:
        prefix = paths[edge.start]
        score = prefix.score + edge.score
        candidate = _path_struct(score, F.array_append(prefix.ids, edge.id), edge.right)
        is_best = (F.size(paths) == edge.end) | (score > F.get(paths, edge.end).score)
        return F.when(
            is_best, F.array_append(F.slice(paths, 1, edge.end), candidate)
        ).otherwise(paths)

    return _viterbi(edges, relax)


def _bpe_path(edges: Column) -> Column:
    """Return the token ids on the only path consistent with the BPE merge order.

    Each position has exactly one valid incoming edge, so the last candidate, a single character, needs no
    validation.
    """

    def find_first_edges(ends: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), sentinel_end),
            lambda end: F.array_position(ends, end).cast("int"),
        )

    def relax(paths: Column, edge: Column, edge_offsets: Column) -> Column:
        prefix = paths[edge.start]

        def takes_precedence(merge: Column) -> Column:
            left_available = -merge.score < F.get(
                prefix.right, edge.start - merge.start - 1
            )
            right_available = -merge.score <= edge.left[merge.end - edge.start - 1]
            return (merge.start < edge.start) & right_available & left_available

        # Skip the last two edges ending at edge.end: they are no longer than it, so cannot cross its start.
        overlapping_edges = F.slice(
            edges,
            edge_offsets[edge.start],
            edge_offsets[edge.end] - edge_offsets[edge.start] - 2,
        )
        skip_check = (edge.start == 0) | (F.size(edge.left) == 1)
        is_valid = skip_check | ~F.exists(
            overlapping_edges, takes_precedence
        ).eqNullSafe(True)
        candidate = _path_struct(
            F.lit(0.0), F.array_append(prefix.ids, edge.id), edge.right
        )
        return F.when(
            (F.size(paths) == edge.end) & is_valid, F.array_append(paths, candidate)
        ).otherwise(paths)

    sentinel_end = F.element_at(edges, -1).end + 1
    edge_offsets = let(F.array_append(edges.end, sentinel_end), find_first_edges)
    return let(
        edge_offsets,
        lambda offsets: _viterbi(
            edges, lambda paths, edge: relax(paths, edge, offsets)
        ),
    )


def _path_struct(score: Column, ids: Column, right: Column) -> Column:
    return F.struct(score.alias("score"), ids.alias("ids"), right.alias("right"))


def _apply_byte_fallback(path: Column, word: Column, first_byte_id: int) -> Column:
    def expand_token(token_id: Column) -> Column:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substring(word, -token_id, 1)), F.lit(".."), 0
        )
        byte_ids = F.transform(
            hex_bytes,
            lambda hex_byte: F.conv(hex_byte, 16, 10).cast("int") + first_byte_id,
        )
        return F.when(token_id >= 0, F.array(token_id)).otherwise(byte_ids)

    def expand_unknown_tokens(ids: Column) -> Column:
        return F.when(F.array_min(ids) >= 0, ids).otherwise(
            F.flatten(F.transform(ids, expand_token))
        )

    return let(path, expand_unknown_tokens)
