"""Corpus loading, and the shared definitions of a document and a word."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.skew import Lookup
from candlemill.sources.archive import archive_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the corpus table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(archive_path(data_dir, name))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` for each non-null ``key``, breaking ties on other columns.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .select(key)
    )
    if duplicate_keys.count() == 0:
        return df
    duplicate_lookup = Lookup(duplicate_keys, [key])
    row_struct = F.struct("*")
    deduplicated = (
        duplicate_lookup.join_to(df, "left_semi")
        .groupBy(key)
        .agg(
            F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct))).alias(
                "chosen"
            )
        )
        .select("chosen.*")
    )
    return duplicate_lookup.join_to(df, "left_anti").union(deduplicated)


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with non-null ``doc_id`` and ``text``."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return deduplicate_by_key(texts)


def update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after ``text`` has changed."""
    if "n_chars" not in docs.columns:
        return docs
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold`` of ``n_folds``, assigned deterministically by its ID's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
