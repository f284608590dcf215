"""Find the exact boundaries of repeats by comparing individual byte windows.

An anchor's windows are shuffled as a single substring. Substrings are range-partitioned evenly and sorted by
seed, so duplicate windows almost always land in the same batch. A seed at a batch boundary may continue into
the next batch, as happens with very common passages. Each distinct window of such a seed is emitted once per
batch for a second pass, sharded by window hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.anchors import ByteWindows, hash_substrings
from candlemill.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    run_starts,
    pack_by_shard,
    unpack_binary_column,
)
from candlemill.llm.workspace import Workspace
from candlemill.operators.skew import repartition_and_group
from candlemill.session import get_shuffle_partitions

_SPANS_SCHEMA = "doc_id long, start int, end int"
_SHARDED_WINDOWS_SCHEMA = (
    "shard int, hashes binary, seeds binary, doc_ids binary, starts binary"
)


def find_repeated_windows(
    texts: DataFrame, anchors: DataFrame, windows: ByteWindows, workspace: Workspace
) -> DataFrame:
    """Return spans covering exactly the windows that occur more than once among the anchors' windows."""
    n_shards = get_shuffle_partitions(texts.sparkSession)

    def match_within_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "stretch"):
            substring_spans, batch = _deduplicate_substrings(batch)
            n_bytes = pc.binary_length(batch["stretch"]).to_numpy()
            n_windows = n_bytes - windows.size + 1
            row_idx = np.repeat(np.arange(len(batch)), n_windows)
            offsets = np.arange(len(row_idx)) - lengths_to_offsets(n_windows)[row_idx]
            data = b"".join(batch["stretch"].to_pylist())
            hashes = hash_substrings(
                data, lengths_to_offsets(n_bytes)[row_idx] + offsets, windows.size
            )
            seeds = batch["seed"].to_numpy()[row_idx]
            doc_ids = batch["doc_id"].to_numpy()[row_idx]
            starts = (batch["first_window"].to_numpy()[row_idx] + offsets).astype(
                np.int32
            )

            is_duplicate, unique_idx = _find_duplicate_windows(hashes, seeds)
            window_spans = _windows_to_spans(
                doc_ids[is_duplicate], starts[is_duplicate], windows
            )
            edge_idx = np.sort(unique_idx[np.isin(seeds[unique_idx], seeds[[0, -1]])])
            columns = {
                "hashes": hashes,
                "seeds": seeds,
                "doc_ids": doc_ids,
                "starts": starts,
            }
            sharded = pack_by_shard(
                hashes[edge_idx] % n_shards,
                **{name: col[edge_idx] for name, col in columns.items()},
            )
            result = pa.concat_tables(
                [substring_spans, window_spans, pa.table(sharded)],
                promote_options="default",
            )
            yield from result.to_batches()

    def match_across_batches(shard: pa.Table) -> pa.Table:
        is_duplicate, _ = _find_duplicate_windows(
            unpack_binary_column(shard["hashes"], np.uint64),
            unpack_binary_column(shard["seeds"], np.int64),
        )
        doc_ids = unpack_binary_column(shard["doc_ids"], np.int64)
        starts = unpack_binary_column(shard["starts"], np.int32)
        return _windows_to_spans(doc_ids[is_duplicate], starts[is_duplicate], windows)

    sort_keys = ["seed", "doc_id", "first_window"]
    substrings = workspace.store(_extract_anchor_substrings(texts, anchors, windows))
    by_seed = substrings.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        sort_keys
    )
    first_pass = workspace.store(
        by_seed.mapInArrow(
            match_within_batches, f"{_SPANS_SCHEMA}, {_SHARDED_WINDOWS_SCHEMA}"
        )
    )
    by_shard = repartition_and_group(first_pass.filter("shard IS NOT NULL"), "shard")
    cross_batch_spans = by_shard.applyInArrow(match_across_batches, _SPANS_SCHEMA)
    return (
        first_pass.filter("shard IS NULL")
        .select(cross_batch_spans.columns)
        .union(cross_batch_spans)
    )


def _extract_anchor_substrings(
    texts: DataFrame, anchors: DataFrame, windows: ByteWindows
) -> DataFrame:
    anchors_by_doc = anchors.groupBy("doc_id").agg(
        F.collect_list(F.struct("seed", "first_window", "n_windows"))
    )

    def extract_substrings(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            batch_texts, batch_anchors = (
                batch["text"].to_pylist(),
                batch["places"].flatten(),
            )
            row_idx = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
            starts = batch_anchors.field("first_window").to_numpy()
            ends = (
                starts + batch_anchors.field("n_windows").to_numpy() + windows.size - 1
            )
            bounds = zip(row_idx.tolist(), starts.tolist(), ends.tolist())
            substrings = [batch_texts[idx][start:end] for idx, start, end in bounds]
            columns = {
                "seed": batch_anchors.field("seed"),
                "doc_id": batch["doc_id"].take(row_idx),
                "first_window": starts,
            }
            yield pa.record_batch({**columns, "stretch": substrings})

    with_anchors = texts.join(anchors_by_doc.toDF("doc_id", "places"), "doc_id")
    return with_anchors.mapInArrow(
        extract_substrings, "seed long, doc_id long, first_window int, stretch binary"
    )


def _deduplicate_substrings(batch: pa.RecordBatch) -> tuple[pa.Table, pa.RecordBatch]:
    """Return the spans of substrings that are exact duplicates, and the batch deduplicated by substring."""
    codes = batch["stretch"].dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    starts = batch["first_window"]
    ends = pc.add(batch["first_window"], pc.binary_length(batch["stretch"]))
    spans = pa.table({"doc_id": batch["doc_id"], "start": starts, "end": ends})
    return spans.filter(counts[codes] > 1), batch.take(first_idx)


def _find_duplicate_windows(
    hashes: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of windows with a duplicate (hash, seed) key, and the index of one window per key."""
    order = np.argsort(hashes)
    same_hash = np.diff(hashes[order]) == 0
    if (same_hash & (np.diff(seeds[order]) != 0)).any():
        order = np.lexsort((seeds, hashes))
    group_starts = np.flatnonzero(
        np.concatenate(([True], ~same_hash | (np.diff(seeds[order]) != 0)))
    )
    group_sizes = np.diff(group_starts, append=len(order))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)
    return is_duplicate, order[group_starts]


def _windows_to_spans(
    doc_ids: np.ndarray, starts: np.ndarray, windows: ByteWindows
) -> pa.Table:
    """Merge each run of windows at consecutive byte offsets in a document into a single span."""
    first_idx = np.union1d(
        run_starts(doc_ids), run_starts(starts - np.arange(len(starts)))
    )
    ends = starts[first_idx] + np.diff(first_idx, append=len(starts)) + windows.size - 1
    return pa.table(
        {
            "doc_id": doc_ids[first_idx],
            "start": starts[first_idx],
            "end": ends.astype(np.int32),
        }
    )
