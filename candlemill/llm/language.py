"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
KDD 2013). Training runs in parallel on shards of the examples, and their states are averaged after each
epoch. Probabilities are then calibrated by temperature scaling on a held-out set (Guo et al., "On
Calibration of Modern Neural Networks", ICML 2017).
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import Batches, split_batches_by_bytes, run_starts
from candlemill.llm.corpus import get_document_texts, deduplicate_by_key
from candlemill.llm.workspace import Workspace
from candlemill.operators.skew import repartition_and_group

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_CHARS = 4
_FEATURE_BITS = 18
# Feature 0 is the intercept, which every text has in addition to its hashed n-grams.
_N_FEATURES = 2**_FEATURE_BITS + 1
_INTERCEPT_VALUE = 0.1

_SHARD_EXAMPLES = 1_000
_CALIBRATION_FRACTION = 0.1
_TEMPERATURES = np.geomspace(1 / 16, 16, 81)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters: the learning rate ``alpha / (beta + sqrt(n))`` and the elastic-net penalties."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.02
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute sparse weights from the accumulated gradients ``z`` and squared gradients ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size depends on the number of languages, not on the corpus."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits with one row per text and one column per language."""
        vectors = (_tf_idf(text, self.idf) for text in texts.to_pylist())
        return np.array(
            [values @ self.weights.take(features, 0) for features, values in vectors],
            float,
        )


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script."""
    return F.coalesce(text.rlike(_LETTER_PATTERN), F.lit(False))


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 2_500, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` of labelled documents that contain a letter.

    Document frequencies are computed over all such documents. The weights and temperature are fitted on a
    sample of about ``examples_per_language`` documents per language, or all of them if there are fewer.
    """
    labelled = deduplicate_by_key(docs.select("doc_id", "text", "lang"))
    labelled = labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    lang_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel(
            (), np.ones(_N_FEATURES, np.float32), np.zeros((_N_FEATURES, 0), np.float32)
        )

    idf = _compute_idf(labelled, sum(lang_counts.values()))
    with Workspace() as workspace:
        examples = workspace.store(
            _sample_examples(labelled, lang_counts, examples_per_language)
        )
        weights = _fit_weights(
            examples.filter("NOT calibrates"), idf, len(lang_counts), optimizer
        )
        model = LanguageModel(tuple(lang_counts), idf, weights)
        return replace(
            model, temperature=_fit_temperature(examples.filter("calibrates"), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, predicted language ``lang_pred`` and its probability ``score``.

    Texts with no letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties between languages are broken alphabetically.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Batches) -> Batches:
        local_model = LanguageModel(**broadcast_model.value)
        for batch in split_batches_by_bytes(batches):
            predictions = np.full(len(batch), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            letter_mask = pc.match_substring_regex(
                batch["text"], _LETTER_PATTERN
            ).to_numpy(zero_copy_only=False)
            if local_model.languages and letter_mask.any():
                logits = local_model.logits(batch["text"].filter(letter_mask))
                predictions[letter_mask] = np.array(local_model.languages, object)[
                    logits.argmax(1)
                ]
                scores[letter_mask] = np.exp(
                    _log_softmax(logits / local_model.temperature).max(1)
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return get_document_texts(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _count_char_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's sorted, distinct feature indices and their counts, ignoring case."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    # Replace ASCII digits and punctuation with spaces, since they carry no language signal.
    chars = np.where(
        (chars > 127) | ((chars >= ord("a")) & (chars <= ord("z"))),
        chars,
        np.uint32(ord(" ")),
    )
    features = [np.zeros(1, np.uint32)]
    hashes = np.ones(len(chars) + 1, np.uint32)
    for offset in range(min(_MAX_NGRAM_CHARS, len(chars))):
        hashes = (hashes[:-1] + chars[offset:]) * np.uint32(0x9E3779B1)
        features.append((hashes >> np.uint32(32 - _FEATURE_BITS)) + np.uint32(1))
    sorted_features = np.sort(np.concatenate(features))
    starts = run_starts(sorted_features)
    return sorted_features[starts].astype(np.intp), np.diff(
        starts, append=len(sorted_features)
    )


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's feature indices and TF-IDF values, L2-normalised excluding the intercept."""
    features, counts = _count_char_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    values /= np.sqrt(values[1:] @ values[1:])
    values[0] = _INTERCEPT_VALUE
    return features, values


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(-1, keepdims=True))


def _compute_idf(labelled: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        counts = np.zeros(_N_FEATURES)
        for batch in split_batches_by_bytes(batches):
            for text in batch["text"].to_pylist():
                counts[_count_char_ngrams(text)[0]] += 1
        yield _to_sparse_entries(counts)

    doc_frequencies = _sum_sparse_entries(
        labelled.select("text").mapInArrow(
            count_doc_frequencies, _SPARSE_ENTRIES_SCHEMA
        ),
        (_N_FEATURES,),
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_examples(
    labelled: DataFrame, lang_counts: dict[str, int], examples_per_language: int
) -> DataFrame:
    """Draw a sample stratified by language.

    Each text gets a ``label``, a ``shard``, a sort key within that shard (``turn``) and a flag marking the
    held-out calibration set (``calibrates``).
    """

    def uniform_hash(salt: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(salt)), 2**40) / 2**40

    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
    lang_count = F.get(F.lit(list(lang_counts.values())), label)
    n_shards = math.ceil(
        sum(min(count, examples_per_language) for count in lang_counts.values())
        / _SHARD_EXAMPLES
    )
    # Skip the holdout for languages with very few examples, which are all needed for training.
    is_holdout = (uniform_hash("calibration") < _CALIBRATION_FRACTION) & (
        lang_count * _CALIBRATION_FRACTION >= 1
    )
    return labelled.filter(
        uniform_hash("sample") * lang_count < examples_per_language
    ).select(
        "text",
        label.alias("label"),
        F.floor(uniform_hash("shard") * n_shards).alias("shard"),
        uniform_hash("turn").alias("turn"),
        is_holdout.alias("calibrates"),
    )


def _fit_weights(
    examples: DataFrame, idf: np.ndarray, n_languages: int, optimizer: Ftrl
) -> np.ndarray:
    state = np.zeros((2, _N_FEATURES, n_languages), np.float32)
    n_shards = max(examples.select("shard").distinct().count(), 1)
    for _ in range(optimizer.epochs):
        state = state + (
            _compute_epoch_updates(examples, idf, state, optimizer) / n_shards
        ).astype(np.float32)
    return optimizer.weights(*state)


def _compute_epoch_updates(
    examples: DataFrame, idf: np.ndarray, state: np.ndarray, optimizer: Ftrl
) -> np.ndarray:
    """Train on each shard for one epoch, starting from ``state``, and return the summed state updates."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        z, n = local_state = broadcast_state.value.copy()
        # Make several passes over a small shard to avoid underfitting when there are few examples.
        for _ in range(min(math.ceil(_SHARD_EXAMPLES / 4 / len(shard)), 5)):
            for text, label in zip(shard["text"], shard["label"].to_pylist()):
                features, values = _tf_idf(text.as_py(), idf)
                old_n = n[features]
                weights = optimizer.weights(z[features], old_n)
                errors = np.exp(_log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                n[features] = new_n = old_n + gradient**2
                z[features] += (
                    gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / optimizer.alpha * weights
                )
        return pa.table(_to_sparse_entries(local_state - broadcast_state.value))

    updates = _sum_sparse_entries(
        repartition_and_group(examples, "shard").applyInArrow(
            train_shard, _SPARSE_ENTRIES_SCHEMA
        ),
        state.shape,
    )
    broadcast_state.destroy()
    return updates


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there is nothing to calibrate on."""
    n_examples = examples.count()
    n_languages = len(model.languages)
    if not n_examples or n_languages < 2:
        return 1.0
    # Smooth the targets as in Platt scaling; perfect accuracy would otherwise drive the temperature to 0.
    targets = (np.eye(n_languages) * n_examples + 1) / (n_examples + n_languages)

    def compute_losses(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            logits, batch_targets = (
                model.logits(batch["text"]),
                targets[batch["label"].to_numpy()],
            )
            yield _to_sparse_entries(
                np.array(
                    [
                        -(batch_targets * _log_softmax(logits / t)).sum()
                        for t in _TEMPERATURES
                    ]
                )
            )

    return float(
        _TEMPERATURES[
            _sum_sparse_entries(
                examples.mapInArrow(compute_losses, _SPARSE_ENTRIES_SCHEMA),
                _TEMPERATURES.shape,
            ).argmin()
        ]
    )


_SPARSE_ENTRIES_SCHEMA = "cell long, value double"


def _to_sparse_entries(values: np.ndarray) -> pa.RecordBatch:
    """Convert an array's non-zero entries to (flat index, value) rows for :func:`_sum_sparse_entries`."""
    indices = np.flatnonzero(values)
    return pa.record_batch(
        {"cell": indices, "value": values.reshape(-1)[indices].astype(float)}
    )


def _sum_sparse_entries(entries: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the sparse entries from all tasks into a dense array of the given ``shape``."""
    sums = entries.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.reshape(-1)[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
