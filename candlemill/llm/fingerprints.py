"""Document fingerprints made of every shingle hash below a fixed fraction of the hash range.

This is FracMinHash (Irber et al., 2022; after Broder, 1997). Unlike a fixed-size sketch, it grows with the
document, so documents of very different lengths can be compared, and partial sketches merge into the
full sketch. A sketch is a sorted array of longs. All functions here are column expressions that run in the
JVM and need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import WORD_PATTERN, get_document_texts
from candlemill.llm.expressions import index_range, let

SHINGLE_WORDS = 5
SCALE = 8

_HASH_BITS = 63
_HEX_DIGITS = 16


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Return the ``doc_id`` and ``sketch`` of each document."""
    return get_document_texts(docs).select(
        "doc_id", sketch(F.col("text"), shingle_words, scale).alias("sketch")
    )


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return a text's distinct word-shingle hashes in the lowest ``1 / scale`` of the hash range.

    Differences in case and whitespace are ignored. A text shorter than a shingle counts as one shingle.
    The sketch is empty for null or blank text, and may be for text with up to a few times ``scale`` shingles.
    """
    max_hash = 2**_HASH_BITS // scale - 1
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )

    def sample_shingles(hashes: Column) -> Column:
        n_shingles = F.least(
            F.size(hashes), F.greatest(F.size(hashes) - shingle_words + 1, F.lit(1))
        )
        shingles = F.transform(
            index_range(n_shingles),
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(hashes, start + 1, shingle_words)), 1
            ),
        )
        return F.filter(shingles, lambda shingle: shingle <= max_hash)

    return F.sort_array(
        F.array_distinct(
            let(F.transform(words, lambda word: F.xxhash64(word)), sample_shingles)
        )
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of two documents' shingles."""
    return F.sort_array(F.array_union(left, right))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two documents. Returns 1 for equal sketches, even if they are empty."""
    n_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``. Returns null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda x: F.lpad(F.hex(x), _HEX_DIGITS, "0")), ""
        )
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Decode a sketch encoded by :func:`sketch_to_hex`."""
    hashes = F.regexp_extract_all(hex_string, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hashes, lambda x: F.conv(x, 16, 10).cast("long"))
