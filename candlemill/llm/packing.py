"""Pack documents into fixed-capacity training sequences, splitting only those that do not fit."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import floor_div
from candlemill.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from candlemill.llm.corpus import get_document_texts
from candlemill.llm.packing_plan import PackingPattern, plan_sequences
from candlemill.llm.tokens import (
    DEFAULT_TOKENIZER,
    ID_BYTES,
    ID_TYPE,
    get_encoder,
    broadcast_tokenizer,
)
from candlemill.llm.workspace import stored
from candlemill.operators.ordered import (
    SeriesSpec,
    RunningAggregate,
    with_running_aggregates,
)
from candlemill.session import get_shuffle_partitions

SEQUENCE_CAPACITY = 4096
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 1,
    tokenizer: str = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Pack documents into one row per training sequence. See :func:`assemble_sequences` for the schema."""
    return assemble_sequences(
        assign_sequences(split_documents(docs, capacity, eos_id, tokenizer), capacity)
    )


def split_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 1,
    tokenizer: str = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields one piece with only ``eos_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenise_and_split(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            ids = get_encoder(tokenizer_broadcast).encode(batch["text"], eos_id)
            n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
            n_pieces = -(-n_tokens // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(n_pieces)[row_idx]
            lengths = np.minimum(n_tokens[row_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": pack_binary_column(
                        unpack_binary_column(ids, ID_TYPE), lengths_to_offsets(lengths)
                    ),
                }
            )

    return get_document_texts(docs).mapInArrow(tokenise_and_split, PIECES_SCHEMA)


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, aiming for the fewest sequences.

    Pieces are keyed by ``doc_id`` and ``piece``, and must have a ``length`` from 1 to ``capacity``.
    Only the length histogram is collected to the driver. The resulting plan has a few rows per
    length, and the n-th piece of a given length is assigned the n-th slot planned for that length.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"))
    slots = np.array(
        list(_iter_slots(plan_sequences(_compute_length_histogram(pieces, capacity)))),
        np.int64,
    )
    plan = spark.createDataFrame(
        pa.table(list(slots.reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS)
    )

    # Salt to avoid skew: the row numbering for a common length is spread over all tasks.
    salt = F.pmod(F.xxhash64("doc_id", "piece"), get_shuffle_partitions(spark))
    ranked = with_running_aggregates(
        pieces.select(
            "doc_id",
            "piece",
            "length",
            salt.alias("salt"),
            F.struct("*").alias("whole"),
        ),
        SeriesSpec(["length"], ["salt", "doc_id", "piece"], [F.col("salt")]),
        number=RunningAggregate(F.sum, F.lit(1).cast("long")),
    )
    slot_idx = F.col("number") - 1 - F.col("first_rank")
    assigned = ranked.join(F.broadcast(plan), "length").filter(
        slot_idx.between(0, F.col("n_pieces") - 1)
    )
    return assigned.select(
        "whole.*",
        (F.col("first_sequence") + floor_div(slot_idx, F.col("per_sequence"))).alias(
            "sequence_id"
        ),
        (
            F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(assigned: DataFrame) -> DataFrame:
    """Aggregate assigned pieces into ``sequence_id``, ``n_tokens``, ``doc_ids``, ``lengths`` and ``ids``.

    ``doc_ids`` and ``lengths`` are ordered by offset, as required to build an attention mask.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count
    return histogram


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row per pattern and length, mapping piece ranks to sequences and offsets."""
    n_assigned, first_sequence = Counter(), 0
    for lengths, copies in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, n_assigned[
                length
            ], per_sequence * copies, per_sequence, first_sequence, offset
            n_assigned[length] += per_sequence * copies
            offset += per_sequence * length
        first_sequence += copies
