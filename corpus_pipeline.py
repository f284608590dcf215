"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained documents with the same
columns as their input. See :mod:`candlemill.llm` for how edge-case rows are handled.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT``, or pass the same arguments to ``spark-submit``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.corpus import read_table, deduplicate_by_key
from candlemill.llm.language import fit_language_model, has_letter, identify_languages
from candlemill.llm.near_duplicates import drop_near_duplicates
from candlemill.llm.packing import pack_documents
from candlemill.llm.repeats import without_repeats
from candlemill.llm.secret_samples import build_labelled_samples
from candlemill.llm.secrets import fit_secret_model, redact_secrets
from candlemill.llm.workspace import Workspace, stored
from candlemill.operators.skew import join_lookup
from candlemill.session import build_session

# Set below 0.5 so that a document split evenly between two known languages is retained.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    If no document has a label, only the first rule applies.
    """
    candidates = deduplicate_by_key(docs).filter(has_letter(F.col("text")))
    model = fit_language_model(docs)
    if not model.languages:
        return candidates
    rejected = identify_languages(docs, model).filter(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return join_lookup(
        candidates, rejected.select("doc_id"), ["doc_id"], "left_anti"
    ).select(docs.columns)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by a Jaccard similarity >= 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated substring of at least 200 bytes, and drop documents left empty as a result."""
    return without_repeats(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder."""
    return redact_secrets(docs, fit_secret_model(build_labelled_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence of at most 4,096 tokens, with its ``doc_ids`` and token ``ids``."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Write the packed sequences of a corpus as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
