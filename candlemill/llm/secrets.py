"""Detect credentials in text using regex patterns and a randomness score.

Two first-order character Markov models, one for random strings and one for ordinary identifiers, are trained
on labelled samples. A long run of key characters is a secret if it is far more likely under the first than
under the second. Training is one aggregation and scanning is one projection, so both run in the JVM.
"""

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    get_document_texts,
    update_char_counts,
    deduplicate_by_key,
)
from candlemill.llm.expressions import prefix_scan, index_range, let

# Span kinds, in tie-break order for spans with the same start.
SECRET_KINDS = ("assign", "access", "hex", "random")

# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal number.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"

# Characters that can appear in keys, grouped by class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_=-]"
ALPHABET = "".join(CHARACTER_CLASSES)

MIN_RANDOM_CHARS = 16
MIN_EVIDENCE_BITS = 12.0
PLACEHOLDER = "[SECRET]"

# Character transitions are smoothed towards class transitions with a fixed interpolation weight and a
# pseudocount, so that rare characters back off to their class.
_CLASS_SMOOTHING_WEIGHT = 0.2
_CLASS_PSEUDOCOUNT = 20

# ``start`` and ``end`` delimit the secret value. ``match_start`` is earlier if the match includes a name.
_SPANS_TYPE = "array<struct<start:int,kind:int,end:int,match_start:int>>"


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios (random vs. ordinary) per character bigram, indexed by ``ALPHABET`` position."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the log2 likelihood ratio (random vs. ordinary) of a string of key characters."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, bigram: acc + lookup[bigram],
        )


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Train both Markov chains from the ``sample`` and ``is_random`` columns.

    Null samples, null labels and characters outside ``ALPHABET`` are ignored. If either label has no
    samples, the model scores every string as zero.
    """
    tokens = F.regexp_extract_all("sample", F.lit(f"{KEY_CHARACTER_PATTERN}+"), 0)
    bigrams = F.explode(F.flatten(F.transform(tokens, _transition_indices))).alias(
        "pair"
    )
    labelled_bigrams = samples.filter(F.col("is_random").isNotNull()).select(
        "is_random", bigrams
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        labelled_bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(bigram, len(ALPHABET))] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * len(ALPHABET) ** 2)
    probs = zip(
        _smoothed_transition_probabilities(counts[True]),
        _smoothed_transition_probabilities(counts[False]),
    )
    return SecretModel(
        tuple(
            round(math.log2(p_random / p_ordinary), 2) for p_random, p_ordinary in probs
        )
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = MIN_EVIDENCE_BITS
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans``: structs of ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points and the end is exclusive. An ``assign`` span covers its whole match,
    from the name to the end of the value. Spans are sorted by start, then in ``SECRET_KINDS`` order; only
    spans of different kinds can overlap.
    """
    matches = F.transform(
        _find_secret_spans(F.col("text"), model, min_bits),
        lambda span: span.withField("start", span.match_start),
    )
    spans = F.transform(
        F.sort_array(matches),
        lambda span: F.struct(
            F.lit(list(SECRET_KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return get_document_texts(docs).select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = MIN_EVIDENCE_BITS,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each contiguous range of secret text with ``placeholder``, preserving all columns.

    Only the value of an assignment is redacted. Texts without secrets, including nulls, are unchanged.
    """
    text = F.col("text")
    redacted = let(
        _find_secret_spans(text, model, min_bits),
        lambda spans: F.when(
            F.size(spans) > 0, _redact_spans(text, spans, placeholder)
        ).otherwise(text),
    )
    return update_char_counts(deduplicate_by_key(docs).withColumn("text", redacted))


def _find_secret_spans(text: Column, model: SecretModel, min_bits: float) -> Column:
    """Return sorted spans with kinds as indices, omitting model spans that duplicate a pattern span."""
    pattern_spans = F.concat(
        _find_regex_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN,
            2,
            lambda value: F.length(value) >= MIN_ASSIGNED_CHARS,
        ),
        _find_regex_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_regex_spans(text, "hex", HEX_PATTERN),
    )
    token_pattern = (
        f"(?<!{KEY_CHARACTER_PATTERN}){KEY_CHARACTER_PATTERN}{{{MIN_RANDOM_CHARS},}}"
    )
    model_spans = _find_regex_spans(
        text,
        "random",
        token_pattern,
        0,
        lambda token: model.evidence(token) >= min_bits,
    )

    def relabel_as_random(span: Column) -> Column:
        return span.withField("kind", F.lit(SECRET_KINDS.index("random"))).withField(
            "match_start", span.start
        )

    def add_model_spans(existing: Column) -> Column:
        return F.concat(
            existing,
            F.array_except(model_spans, F.transform(existing, relabel_as_random)),
        )

    return F.sort_array(let(pattern_spans, add_model_spans))


def _find_regex_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    predicate: Callable[[Column], Column] = lambda value: F.lit(True),
) -> Column:
    """Return the spans of capture ``group`` that satisfy ``predicate``. The group must end the pattern.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def compute_spans(values: Column, matches: Column) -> Column:
        gaps = F.split(text, pattern)
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(F.concat_ws("", gap, match))
        )

        def build_span(end: Column, index: Column) -> Column:
            start = end - F.length(values[index])
            match_start = end - F.length(matches[index])
            return F.when(
                predicate(values[index]),
                F.struct(start, F.lit(SECRET_KINDS.index(kind)), end, match_start),
            )

        ends = F.slice(prefix_scan(lengths, operator.add), 2, F.size(values))
        return F.array_compact(F.transform(ends, build_span)).cast(_SPANS_TYPE)

    def get_spans_or_empty(values: Column) -> Column:
        spans = let(
            F.regexp_extract_all(text, F.lit(pattern), 0),
            lambda matches: compute_spans(values, matches),
        )
        return F.when(F.exists(values, predicate), spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), group), get_spans_or_empty)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Redact the spans by joining the text around them with the placeholder."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not have to scan the text from the start.
        byte_order_mark = F.lit(b"\x00\x00\xfe\xff")
        segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(byte_order_mark, segment), "UTF-32")

    def extract_gaps(utf32: Column) -> Column:
        def extract_gap(covered_end: Column, index: Column) -> Column:
            next_start = F.coalesce(
                F.get(spans, index).start, (F.length(utf32) / 4).cast("int")
            )
            is_first_or_last = (index == 0) | (index == F.size(spans))
            return F.when(
                is_first_or_last | (next_start > covered_end),
                slice_text(utf32, covered_end, next_start),
            )

        return F.transform(prefix_scan(spans.end, F.greatest), extract_gap)

    return F.array_join(let(F.encode(text, "UTF-32"), extract_gaps), placeholder)


def _transition_indices(token: Column) -> Column:
    """Return the flattened transition matrix index of each bigram in a string of key characters."""
    char_codes = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET)) - 1
    )
    return let(
        char_codes,
        lambda codes: F.transform(
            index_range(F.size(codes) - 1),
            lambda i: codes[i] * len(ALPHABET) + codes[i + 1],
        ),
    )


def _smoothed_transition_probabilities(counts: Counter[tuple[int, int]]) -> list[float]:
    """Return the flattened character transition matrix, smoothed so that no probability is zero."""
    char_class = [
        class_index
        for class_index, members in enumerate(CHARACTER_CLASSES)
        for _ in members
    ]
    char_totals = Counter()
    class_transitions = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_transitions[char_class[first], char_class[second]] += count
        class_totals[char_class[first]] += count

    def probability(first: int, second: int) -> float:
        source = char_class[first]
        target = char_class[second]
        class_prob = (class_transitions[source, target] + 1) / (
            class_totals[source] + len(CHARACTER_CLASSES)
        )
        prior = class_prob / len(CHARACTER_CLASSES[target])
        posterior = (counts[first, second] + _CLASS_PSEUDOCOUNT * prior) / (
            char_totals[first] + _CLASS_PSEUDOCOUNT
        )
        return (
            1 - _CLASS_SMOOTHING_WEIGHT
        ) * posterior + _CLASS_SMOOTHING_WEIGHT * prior

    return [
        probability(first, second)
        for first in range(len(ALPHABET))
        for second in range(len(ALPHABET))
    ]
