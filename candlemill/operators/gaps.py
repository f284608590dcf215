"""Gap detection for integer sequences such as topic offsets and trade ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.ordered import SeriesSpec, with_previous_row
from candlemill.operators.skew import join_lookup

# Each bitmask word records which of 2^6 consecutive sequence numbers are present.
_WORD_BITS = 6
_TOP_BIT = 2**_WORD_BITS - 1

# Limit each sorted block to 2^18 consecutive sequence numbers.
_BLOCK_BITS = 18


def find_sequence_gaps(
    rows: DataFrame, key_col: str, sequence_col: str, timestamp_col: str
) -> DataFrame:
    """Return one row per range of missing sequence numbers between two observed numbers of a key.

    ``before_at`` is the latest timestamp of the number before the gap, and ``after_at`` is the earliest
    timestamp of the number after it. Rows with a null key or sequence number are ignored.

    Sequences are mostly complete, so few rows are relevant. The first pass uses bitmasks to find the
    gap boundaries, and the second looks up timestamps for those numbers only.
    """
    rows = rows.filter(F.isnotnull(key_col) & F.isnotnull(sequence_col))
    numbers = rows.select(key_col, F.col(sequence_col).alias("number"), timestamp_col)
    boundaries = (
        join_lookup(
            numbers, _find_gap_boundaries(numbers, key_col), [key_col, "number"]
        )
        .groupBy(key_col, "number", "follows_gap")
        .agg(
            F.min(timestamp_col).alias("first_seen"),
            F.max(timestamp_col).alias("last_seen"),
        )
    )
    series = SeriesSpec([key_col], ["number"], [F.shiftright("number", _BLOCK_BITS)])
    first_missing = F.col("previous.number") + 1
    return (
        with_previous_row(boundaries, series, "first_seen", "last_seen")
        .filter(F.col("follows_gap") & F.isnotnull("previous"))
        .select(
            key_col,
            first_missing.alias("first_missing"),
            (F.col("number") - 1).alias("last_missing"),
            F.try_subtract("number", first_missing).alias("n_missing"),
            F.col("previous.last_seen").alias("before_at"),
            F.col("first_seen").alias("after_at"),
        )
    )


def _find_gap_boundaries(numbers: DataFrame, key_col: str) -> DataFrame:
    """Find numbers missing a predecessor or successor; ``follows_gap`` flags a missing predecessor."""
    word, present = F.col("word"), F.col("present")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("number", _TOP_BIT + 1)
    )
    by_word = numbers.groupBy(key_col, F.shiftright("number", _WORD_BITS).alias("word"))
    # The lowest and highest bits of a word each have a neighbour in an adjacent word.
    neighbour_masks = F.array(
        _build_bitmask_struct(
            word,
            present,
            has_lower=F.shiftleft(present, 1),
            has_upper=F.shiftrightunsigned(present, 1),
        ),
        _build_bitmask_struct(
            word + 1, has_lower=F.shiftrightunsigned(present, _TOP_BIT)
        ),
        _build_bitmask_struct(word - 1, has_upper=F.shiftleft(present, _TOP_BIT)),
    )
    has_both_neighbours = F.col("has_lower").bitwiseAND(F.col("has_upper"))
    return (
        by_word.agg(F.bit_or(bitmask).alias("present"))
        .select(key_col, F.inline(neighbour_masks))
        .groupBy(key_col, "word")
        .agg(
            *(
                F.bit_or(name).alias(name)
                for name in ("present", "has_lower", "has_upper")
            )
        )
        .withColumn("is_border", present.bitwiseAND(F.bitwise_not(has_both_neighbours)))
        .filter(F.col("is_border") != 0)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_TOP_BIT))))
        .filter(F.getbit("is_border", "bit") == 1)
        .select(
            key_col,
            (F.shiftleft(word, _WORD_BITS) + F.col("bit")).alias("number"),
            (F.getbit("has_lower", "bit") == 0).alias("follows_gap"),
        )
    )


def _build_bitmask_struct(
    word: Column,
    present: Column | int = 0,
    has_lower: Column | int = 0,
    has_upper: Column | int = 0,
) -> Column:
    fields = {
        "word": word,
        "present": present,
        "has_lower": has_lower,
        "has_upper": has_upper,
    }
    return F.struct(
        *(F.lit(value).cast("long").alias(name) for name, value in fields.items())
    )
