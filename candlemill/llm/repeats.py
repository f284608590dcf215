"""Exact substring deduplication of a corpus, using prefix doubling over a sparse suffix array.

The task follows Lee et al., "Deduplicating Training Data Makes Language Models Better", ACL 2022. Only
suffixes that start at anchors (see :mod:`candlemill.llm.anchors`) are ranked, about one position in fifty,
which is enough to detect every repeat. As in Manber and Myers (1993), each is first ranked by a short seed.
Each pass then pairs a suffix's rank with that of the suffix 1, 2, 4, ... anchors ahead, sorts the pairs
and reranks them. A suffix is finished as soon as it is unique, or is still tied past the length threshold.

This finds the interior of every repeat. Its boundaries lie between anchors, so each window there is then
compared with the windows that share its seed, which makes the result byte-exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.anchors import ByteWindows, hash_substrings
from candlemill.llm.arrays import Batches, split_batches_by_bytes
from candlemill.llm.corpus import (
    get_document_texts,
    update_char_counts,
    deduplicate_by_key,
)
from candlemill.llm.repeat_ends import find_repeated_windows
from candlemill.llm.workspace import Workspace, stored, union_all
from candlemill.operators.skew import join_lookup

MIN_REPEAT_BYTES = 200

_ANCHOR_COLUMNS = ("index", "start", "first_window", "n_windows")
_MAX_PASSES = 32


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Find the maximal UTF-8 byte spans covered by duplicate substrings of at least ``min_bytes``.

    Returns ``doc_id``, ``start`` and ``end`` (exclusive). Occurrences may be in the same document and may
    overlap. Every occurrence is reported, including the first, and no match crosses a document boundary.
    """
    windows = ByteWindows(min_bytes)
    texts = get_document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    texts = texts.filter(F.length("text") >= min_bytes)
    with Workspace() as workspace:
        duplicates = workspace.store(_find_exact_duplicates(texts, workspace))
        texts = join_lookup(
            texts,
            duplicates.filter("NOT is_first").select("doc_id"),
            ["doc_id"],
            "left_anti",
        )
        with Workspace() as seed_workspace:
            anchors = seed_workspace.store(_extract_anchors(texts, windows))
            repeated_seeds = seed_workspace.store(
                anchors.groupBy("seed").count().filter("count > 1").select("seed")
            )
            candidates = workspace.store(anchors.join(repeated_seeds, "seed"))
        with Workspace() as doubling_workspace:
            confirmed_spans = union_all(
                [
                    duplicates,
                    _find_repeated_prefixes(candidates, windows, doubling_workspace),
                ]
            )
            interiors = workspace.store(_merge_spans(confirmed_spans))
        uncovered_seeds = workspace.store(
            _filter_uncovered_anchors(candidates, interiors, windows)
            .select("seed")
            .distinct()
        )
        boundaries = find_repeated_windows(
            texts, candidates.join(uncovered_seeds, "seed"), windows, workspace
        )
        return stored(_merge_spans(interiors.unionByName(boundaries)))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, sorted removed ``spans`` and ``kept`` bytes."""
    text = F.col("text").cast("binary")
    return _with_spans(
        get_document_texts(docs), find_repeated_spans(docs, min_bytes)
    ).select(
        "doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        "spans",
        F.arrow_udf(_remove_spans_from_bytes, "binary")(text, "spans").alias("kept"),
    )


def without_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated spans from each document's text, preserving all columns.

    A character split by a span boundary is dropped, as is a document that is entirely covered by repeats.
    Texts without repeats, including nulls, are unchanged.
    """
    doc_structs = deduplicate_by_key(docs).select(
        "doc_id", F.struct("*").alias("whole")
    )
    text = F.col("whole.text").cast("binary")
    first_span = F.get("spans", 0)
    is_fully_repeated = F.coalesce(
        first_span.end - first_span.start == F.length(text), F.lit(False)
    )
    cleaned_doc = F.col("whole").withField(
        "text", F.arrow_udf(_remove_spans_from_text, "string")(text, "spans")
    )
    remaining = _with_spans(doc_structs, find_repeated_spans(docs, min_bytes)).filter(
        ~is_fully_repeated
    )
    return update_char_counts(
        remaining.select(cleaned_doc.alias("whole")).select("whole.*")
    )


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    empty_spans = F.array().cast(spans_by_doc.schema["spans"].dataType)
    return docs.join(spans_by_doc, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    pairs = zip(texts, spans)
    return pa.array(
        (remove_spans(t.as_py(), s.as_py()) if len(s) else t.as_py() for t, s in pairs),
        pa.binary(),
    )


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (value.as_py() for value in _remove_spans_from_bytes(texts, spans))
    return pa.array(
        (None if value is None else value.decode(errors="ignore") for value in cleaned),
        pa.string(),
    )


def _find_exact_duplicates(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a full-length span for each duplicate text. Only the ``is_first`` copy needs suffix ranking."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = workspace.store(
        texts.select("doc_id", digest, F.length("text").alias("end"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n_copies")
    )
    duplicates = join_lookup(digests, groups.filter("n_copies > 1"), ["digest"])
    return duplicates.selectExpr(
        "doc_id", "0 AS start", "end", "doc_id = first AS is_first"
    )


def _extract_anchors(texts: DataFrame, windows: ByteWindows) -> DataFrame:
    """Return one row per anchor with its ``index`` in the document, ``start``, windows and ``seed`` rank."""

    def extract_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            anchor_arrays, seeds = [], []
            for text in batch["text"].to_pylist():
                starts, first_window, n_windows = windows.anchors(text)
                anchor_arrays.append(
                    np.array(
                        [np.arange(len(starts)), starts, first_window, n_windows],
                        np.int32,
                    )
                )
                seeds.append(hash_substrings(text, starts, windows.seed_bytes))
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(
                        batch["doc_id"].to_numpy(),
                        [len(doc_seeds) for doc_seeds in seeds],
                    ),
                    "seed": np.concatenate(seeds).view(np.int64),
                    **dict(zip(_ANCHOR_COLUMNS, np.hstack(anchor_arrays))),
                }
            )

    schema = ", ".join(
        ["doc_id long", "seed long", *(f"{name} int" for name in _ANCHOR_COLUMNS)]
    )
    return texts.mapInArrow(extract_partition, schema)


def _find_repeated_prefixes(
    candidates: DataFrame, windows: ByteWindows, workspace: Workspace
) -> DataFrame:
    """Find repeats by prefix doubling. A suffix's ``rank`` identifies its bytes from ``start`` to ``end``."""
    start, end = F.col("start"), F.col("end")
    seed_end = (start + windows.seed_bytes).alias("end")
    suffixes = candidates.select(
        "doc_id", "index", start, seed_end, F.col("seed").alias("rank")
    )
    finished = []
    for pass_index in range(_MAX_PASSES):
        successors = union_all([suffixes, *finished]).select(
            "doc_id",
            (F.col("index") - 2**pass_index).alias("index"),
            end,
            F.col("rank").alias("next_rank"),
        )
        # A suffix whose successor is unique or missing is also unique, so the inner join drops it.
        pairs = (
            suffixes.drop("end")
            .join(successors, ["doc_id", "index"])
            .withColumn("reach", end - start)
        )
        ranked = _rerank_suffixes(pairs, pass_index, workspace)
        finished.append(ranked.filter(end - start >= windows.size))
        suffixes = ranked.filter(end - start < windows.size)
        if suffixes.count() == 0:
            break
    return union_all(finished)


def _rerank_suffixes(
    pairs: DataFrame, pass_index: int, workspace: Workspace
) -> DataFrame:
    """Sort the rank pairs shared by multiple suffixes and use each pair's position as their new rank.

    Pairs are counted before the shuffle, and both sides of the join are materialised, so that adaptive
    query execution can split the skewed partitions caused by a very common passage.
    """
    join_keys = ["rank", "next_rank", "reach"]
    with Workspace() as pass_workspace:
        pairs = pass_workspace.store(pairs)
        repeated_pairs = (
            pairs.groupBy(join_keys)
            .count()
            .filter("count > 1")
            .sortWithinPartitions(join_keys)
        )
        # Finished suffixes keep their ranks from earlier passes, so ranks must not collide across passes.
        new_rank = F.monotonically_increasing_id() * _MAX_PASSES + pass_index
        ranks = pass_workspace.store(
            repeated_pairs.select(*join_keys, new_rank.alias("new_rank"))
        )
        ranked = pairs.join(ranks, join_keys).selectExpr(
            "doc_id", "index", "start", "end", "new_rank AS rank"
        )
        return workspace.store(ranked)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(
        F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")
    )
    marked = spans.select("doc_id", "start", "end", run_start.alias("opens_at"))
    runs = marked.select(
        "doc_id", F.max("opens_at").over(doc_window).alias("start"), "end"
    )
    return runs.groupBy("doc_id", "start").agg(F.max("end").alias("end"))


def _filter_uncovered_anchors(
    anchors: DataFrame, spans: DataFrame, windows: ByteWindows
) -> DataFrame:
    """Return the anchors whose windows are not fully contained in a single span."""
    required_end = F.col("first_window") + F.col("n_windows") + windows.size - 1
    anchor_ranges = anchors.withColumns(
        {"start": F.col("first_window"), "needed_to": required_end}
    )
    covered_end = F.max("end").over(Window.partitionBy("doc_id").orderBy("start"))
    return (
        union_all([spans, anchor_ranges])
        .withColumn("end", covered_end)
        .filter("needed_to > coalesce(end, 0)")
    )
