"""Document scoring with a Katz backoff word n-gram model trained on the whole corpus.

Follows Katz, "Estimation of Probabilities from Sparse Data", IEEE TASSP 1987. The probability of a seen
n-gram is its count, Good-Turing discounted if small, divided by its context's total. An unseen n-gram gets
the probability of its suffix times the context's backoff weight, which normalises the context's
probabilities to sum to 1. If discounting leaves a context no leftover mass, one pseudo-count is added and
reserved for backoff. Unseen words share the leftover unigram mass, as if they numbered vocabulary size + 1.

Each order has a partitioned table (see :mod:`candlemill.llm.ngram_tables`). Each block of documents
looks up its distinct n-grams in these tables, and its tokens are scored from the lookup results.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    Batches,
    to_binary_row,
    iter_single_rows,
    pack_by_shard,
    unpack_binary_column,
)
from candlemill.llm.corpus import get_document_texts
from candlemill.llm.ngram_tables import (
    ENTRIES_SCHEMA,
    NgramTable,
    repartition_and_group,
    assign_shards,
    sum_by_key,
    lookup_values,
)
from candlemill.llm.ngrams import BLOCKS_SCHEMA, Block, compute_ngram_keys, to_blocks
from candlemill.llm.workspace import Workspace, stored, union_all
from candlemill.sources.folders import Folder

NGRAM_ORDER = 2
MAX_DISCOUNTED_COUNT = 5

# Bytes of training text per shard. Each block sends a row to every shard, so extra shards only add overhead.
SHARD_TEXT_BYTES = 4 * 1024 * 1024
MIN_SHARDS = 8

# Large shuffles run in this many sequential passes to reduce peak disk usage.
N_PASSES = 3

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# A table stores each n-gram's count and, below the highest order, the two masses that determine its backoff
# weight as a context: the mass freed by discounting its successors, and their discounted mass one order lower.
_COUNT, _FREED, _LOWER_KEPT = range(3)
_COUNTS_SCHEMA = "shard int, contexts binary, suffixes binary, counts binary"
_SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata, excluding the tables. ``discounts[n - 1][c]`` is the retained fraction of a count ``c``."""

    n_shards: int
    n_tokens: int
    n_words: int
    freed_by_words: float
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)

    def width(self, n: int) -> int:
        """Return the number of values per key in the table of order ``n``."""
        return 1 if n == self.order else 3

    def kept(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Apply the discounts for order ``n`` to ``counts``."""
        factors = np.array([*self.discounts[n - 1], 1.0])
        return (
            counts
            * factors[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1).astype(np.intp)]
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model, consisting of a summary and one n-gram table per order."""

    summary: ModelSummary
    tables: list[NgramTable]

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        for n, table in enumerate(self.tables, 1):
            table.rows.write.parquet(f"{path}/order-{n}", compression="zstd")
        folder = Folder(self.tables[0].rows.sparkSession, path)
        folder.write_note(_SUMMARY_FILE, json.dumps(asdict(self.summary)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by :meth:`save`."""
        if (summary_json := Folder(spark, path).read_note(_SUMMARY_FILE)) is None:
            raise FileNotFoundError(f"No language model in {path}")
        summary = ModelSummary(**json.loads(summary_json))
        reader = spark.read.schema(ENTRIES_SCHEMA)
        orders = range(1, summary.order + 1)
        table_args = [
            (reader.parquet(f"{path}/order-{n}"), summary.width(n), summary.n_shards)
            for n in orders
        ]
        return cls(summary, [NgramTable(*args) for args in table_args])


def good_turing_discounts(count_of_counts: dict[int, int]) -> list[float]:
    """Return Katz's discount for each count from 0 to ``MAX_DISCOUNTED_COUNT``, or 1 where data is too sparse."""
    mass = [
        count * count_of_counts.get(count, 0)
        for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    if mass[-1] >= mass[1]:
        return [1.0] * (MAX_DISCOUNTED_COUNT + 1)
    cutoff_ratio = mass[-1] / mass[1]
    ratios = [
        mass[count + 1] / mass[count] if mass[count] else 1.0
        for count in range(MAX_DISCOUNTED_COUNT + 1)
    ]
    return [
        (ratio - cutoff_ratio) / (1 - cutoff_ratio) if cutoff_ratio < ratio < 1 else 1.0
        for ratio in ratios
    ]


def fit_katz(
    docs: DataFrame, order: int = NGRAM_ORDER, n_waves: int = N_PASSES
) -> KatzModel:
    """Fit a Katz model by counting all n-grams up to ``order`` in all documents, without pruning.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended.
    """
    texts = get_document_texts(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(MIN_SHARDS, math.ceil(n_bytes / SHARD_TEXT_BYTES))
    with Workspace() as workspace:

        def run_in_passes(step: Callable[[range], DataFrame]) -> DataFrame:
            bounds = [
                n_shards * pass_index // n_waves for pass_index in range(n_waves + 1)
            ]
            return union_all(
                workspace.store(step(range(*shard_bounds)))
                for shard_bounds in pairwise(bounds)
            )

        with Workspace() as scratch:
            blocks = scratch.store(texts.mapInArrow(to_blocks, BLOCKS_SCHEMA))
            counts = [
                run_in_passes(partial(_count_ngrams, blocks, n, n_shards))
                for n in range(1, order + 1)
            ]
        summary = _summarise_counts(counts, n_shards)
        tables = []
        for n in range(1, order + 1):
            table = NgramTable(
                _build_count_entries(counts[n - 1], summary.width(n)),
                summary.width(n),
                n_shards,
            )
            if n < order:
                table = table.plus(
                    run_in_passes(
                        partial(
                            _build_backoff_entries, counts[n], table, n + 1, summary
                        )
                    )
                )
            tables.append(replace(table, rows=stored(table.rows)))
        return KatzModel(summary, tables)


def score_documents(
    docs: DataFrame, model: KatzModel, n_waves: int = N_PASSES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_known`` counts in-vocabulary tokens. ``score`` is the log10 probability of the text, including its end
    token, and ``base_score`` is the same under a unigram model with add-one smoothing. Both are finite.
    """
    texts = get_document_texts(docs)
    summary = model.summary

    def score(row: pa.Table, lookups: pa.Table) -> pa.Table:
        return _score_block(Block.of(row), lookups, summary)

    def run_pass(pass_index: int) -> DataFrame:
        with Workspace() as workspace:
            pass_texts = texts.where(
                F.pmod(F.xxhash64("doc_id"), n_waves) == pass_index
            )
            blocks = workspace.store(pass_texts.mapInArrow(to_blocks, BLOCKS_SCHEMA))
            lookups = union_all(
                workspace.store(
                    table.answers(blocks, _make_ngram_key_extractor(n))
                ).withColumn("n", F.lit(n))
                for n, table in enumerate(model.tables, 1)
            )
            return stored(
                _cogroup_with_lookups(blocks, lookups).applyInArrow(
                    score, SCORES_SCHEMA
                )
            )

    return union_all([run_pass(pass_index) for pass_index in range(n_waves)])


def _cogroup_with_lookups(blocks: DataFrame, lookups: DataFrame) -> PandasCogroupedOps:
    n_blocks = blocks.count()
    return repartition_and_group(blocks, ["block"], n_blocks).cogroup(
        repartition_and_group(lookups, ["block"], n_blocks)
    )


def _count_ngrams(blocks: DataFrame, n: int, n_shards: int, due: range) -> DataFrame:
    """Return one row per shard in ``due``, with its n-gram counts and a histogram of the small counts."""

    def count_blocks(batches: Batches) -> Batches:
        for row in iter_single_rows(batches):
            contexts, suffixes, counts = Block.of(row).occurrences(n)
            keys = compute_ngram_keys(contexts, suffixes)
            shards = assign_shards(keys, n_shards)
            pass_indices = np.flatnonzero((shards >= due.start) & (shards < due.stop))
            first_indices, sums = sum_by_key(keys[pass_indices], counts[pass_indices])
            indices = pass_indices[first_indices]
            sums = sums.astype(np.int32)
            yield pack_by_shard(
                shards[indices],
                contexts=contexts[indices],
                suffixes=suffixes[indices],
                counts=sums,
            )

    def count_shard(rows: pa.Table) -> pa.Table:
        contexts = unpack_binary_column(rows["contexts"], np.uint64)
        suffixes = unpack_binary_column(rows["suffixes"], np.uint64)
        partial_counts = unpack_binary_column(rows["counts"], np.int32).astype(np.int64)
        indices, counts = sum_by_key(
            compute_ngram_keys(contexts, suffixes), partial_counts
        )
        packed_columns = to_binary_row(
            contexts=contexts[indices], suffixes=suffixes[indices], counts=counts
        )
        histogram = np.bincount(np.minimum(counts, MAX_DISCOUNTED_COUNT + 2))
        return pa.table(
            {
                "shard": rows["shard"][:1],
                **packed_columns,
                "total": [counts.sum()],
                "histogram": [histogram],
            }
        )

    by_shard = repartition_and_group(
        blocks.mapInArrow(count_blocks, _COUNTS_SCHEMA), ["shard"], n_shards
    )
    return by_shard.applyInArrow(
        count_shard, f"{_COUNTS_SCHEMA}, total long, histogram array<long>"
    )


def _summarise_counts(counts: list[DataFrame], n_shards: int) -> ModelSummary:
    histograms = [
        dict(
            table.select(F.posexplode("histogram")).groupBy("pos").sum("col").collect()
        )
        for table in counts
    ]
    discounts = [good_turing_discounts(histogram) for histogram in histograms]
    leftover_mass = sum(
        (1 - factor) * count * histograms[0].get(count, 0)
        for count, factor in enumerate(discounts[0])
    )
    n_tokens = counts[0].agg(F.sum("total")).first()[0] or 0
    return ModelSummary(
        n_shards, n_tokens, sum(histograms[0].values()), leftover_mass, discounts
    )


def _build_count_entries(counts: DataFrame, width: int) -> DataFrame:
    """Build n-gram table entries with only the counts populated."""

    def to_entries(batches: Batches) -> Batches:
        for row in iter_single_rows(batches):
            keys = compute_ngram_keys(
                unpack_binary_column(row["contexts"], np.uint64),
                unpack_binary_column(row["suffixes"], np.uint64),
            )
            values = np.zeros((len(keys), width))
            values[:, _COUNT] = unpack_binary_column(row["counts"], np.int64)
            yield pa.record_batch(
                {"shard": row["shard"], **to_binary_row(keys=keys, values=values)}
            )

    return counts.mapInArrow(to_entries, ENTRIES_SCHEMA)


def _build_backoff_entries(
    counts: DataFrame,
    lower_table: NgramTable,
    n: int,
    summary: ModelSummary,
    due: range,
) -> DataFrame:
    """Compute the two backoff masses that n-grams in the ``due`` shards add to their contexts in ``lower_table``."""

    def compute_masses(row: pa.Table, lookups: pa.Table) -> pa.Table:
        contexts = unpack_binary_column(row["contexts"], np.uint64)
        ngram_counts = unpack_binary_column(row["counts"], np.int64)
        values = np.zeros((len(ngram_counts), summary.width(n - 1)))
        values[:, _FREED] = ngram_counts - summary.kept(n, ngram_counts)
        values[:, _LOWER_KEPT] = summary.kept(
            n - 1, lookup_values(_unpack_suffixes(row), lookups)[:, _COUNT]
        )
        indices, sums = sum_by_key(contexts, values)
        return pa.table(
            pack_by_shard(
                assign_shards(contexts[indices], summary.n_shards),
                keys=contexts[indices],
                values=sums,
            )
        )

    counts = counts.where(F.col("shard").between(due.start, due.stop - 1))
    blocks = counts.selectExpr(
        "bigint(shard) AS block", "contexts", "suffixes", "counts"
    )
    lookups = lower_table.answers(blocks.select("block", "suffixes"), _unpack_suffixes)
    return _cogroup_with_lookups(blocks, lookups).applyInArrow(
        compute_masses, ENTRIES_SCHEMA
    )


def _unpack_suffixes(row: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpack_binary_column(row["suffixes"], np.uint64)


def _make_ngram_key_extractor(n: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    return lambda row: compute_ngram_keys(*Block.of(row).occurrences(n)[:2])


def _score_block(block: Block, lookups: pa.Table, summary: ModelSummary) -> pa.Table:
    """Score a block's documents by evaluating the backoff recursion for all tokens at once, from unigrams up."""
    entries = lookup_values(
        block.words, lookups.filter(lookups["n"].to_numpy() == 1)
    ).take(block.codes, 0)
    word_counts = entries[:, _COUNT]
    totals = np.full(
        len(entries), summary.n_tokens + (summary.freed_by_words == 0), float
    )
    unseen_mass = (summary.freed_by_words or 1) / (summary.n_words + 1)
    probability = (
        np.where(word_counts > 0, summary.kept(1, word_counts), unseen_mass) / totals
    )

    for n in range(2, summary.order + 1):
        ngrams = block.grams(n)
        # A token's context ends at the previous token. Each text's first word is preceded by an end token.
        context_counts, leftover_mass, lower_order_mass = np.roll(entries, 1, axis=0)[
            ngrams.tokens
        ].T
        entries = np.zeros((len(entries), summary.width(n)))
        entries[ngrams.tokens] = lookup_values(
            ngrams.keys, lookups.filter(lookups["n"].to_numpy() == n)
        )
        counts = entries[ngrams.tokens, _COUNT]
        context_totals = context_counts + (leftover_mass == 0)
        backoff_weight = (
            (leftover_mass + (leftover_mass == 0))
            / context_totals
            / (1 - lower_order_mass / totals[ngrams.tokens])
        )
        backoff_prob = backoff_weight * probability[ngrams.tokens]
        probability[ngrams.tokens] = np.where(
            counts > 0, summary.kept(n, counts) / context_totals, backoff_prob
        )
        totals[ngrams.tokens] = context_totals

    base_log_probs = np.log10(
        (word_counts + 1) / (summary.n_tokens + summary.n_words + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.n_tokens,
            "n_known": block.per_document((word_counts > 0).astype(np.int64)),
            "base_score": block.per_document(base_log_probs),
            "score": block.per_document(np.log10(probability)),
        }
    )
