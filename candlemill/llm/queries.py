"""``(spark, data_dir)`` queries that run each operator on a full corpus with its production settings.

Most large outputs are reported as checksums, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.corpus import in_fold, read_table
from candlemill.llm.katz import fit_katz, score_documents
from candlemill.llm.language import fit_language_model, identify_languages
from candlemill.llm.near_duplicates import group_near_duplicates
from candlemill.llm.neighbours import find_nearest_neighbours
from candlemill.llm.packing import split_documents, assign_sequences
from candlemill.llm.pieces import encode_pieces
from candlemill.llm.repeats import remove_repeats
from candlemill.llm.secret_samples import build_labelled_samples
from candlemill.llm.secrets import find_secrets, fit_secret_model
from candlemill.llm.token_files import read_token_files, write_token_files
from candlemill.sources.scratch import create_scratch_folder

# DuckDB reference query for the exact result that ``embedding_neighbours`` approximates.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
)
SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector) AS score,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, v.vec_id) AS rank
FROM usable q JOIN usable v ON q.vec_id % 20 = 0 AND q.vec_id <> v.vec_id
QUALIFY rank <= 20
"""

# DuckDB reference query for all but the last column of ``language_model_scores``. Requires a ``crc32(text)`` UDF.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM totals) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 4,096-token training sequences."""
    pieces = split_documents(read_table(spark, data_dir))
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in scratch space, then read back and checksum each document's ids."""
    path = create_scratch_folder(spark, "tokens").path
    write_token_files(read_table(spark, data_dir), path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a checksum of the pattern matches."""
    docs = read_table(spark, data_dir)
    pattern_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return find_secrets(docs, fit_secret_model(build_labelled_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir), shingle_words=2)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of at least 200 bytes, and checksum the remaining text."""
    return remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "spans", F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of the documents from training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 7)
    model = fit_katz(docs.filter(~held_out))
    train_tokens = F.lit(model.summary.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and a checksum of the decoded text."""
    return encode_pieces(read_table(spark, data_dir), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )
