"""Generate labelled training samples for the secret model from an unlabelled corpus."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.secrets import (
    ACCESS_KEY_PATTERN,
    ASSIGNMENT_PATTERN,
    HEX_PATTERN,
    KEY_CHARACTER_PATTERN,
)

# Words commonly used in source code identifiers.
IDENTIFIER_WORDS = """
    abstract access account adapter add address all application array async attribute auth balance base
    batch block buffer build builder by cache callback change check child class client column command
    component config connection content context controller count create current customer data database date
    default delete description dispatch document element empty error event exception execute factory fetch
    field file filter find first folder format from function get global group handler has header helper http
    id image index info initialize input instance interface is item job json key layout length library
    limit link list listener load local lock log manager map max message method model module name network
    new next node null number object offset on option order output package page parameter parse path
    payment point policy pool process product profile property provider public query queue read record
    remove render repository request resource response result retry row schema search server service session
    set settings size socket source start state status storage stream string system table task template test
    text thread time timeout to transaction type update url user utils validate value version view window
    with worker write xml zone
""".split()


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 2_000, n_generated: int = 4_000
) -> DataFrame:
    """Build a training set with ``sample`` and ``is_random`` columns.

    Negatives are the distinct tokens of about ``max_documents`` documents, excluding secret pattern
    matches, plus ``n_generated`` identifiers in each common naming style. Positives are ``n_generated``
    digests in each alphabet commonly used for keys.
    """
    spark = docs.sparkSession
    negatives = _sample_corpus_tokens(docs, max_documents).union(
        _generate_identifiers(spark, n_generated)
    )
    positives = _generate_random_keys(spark, n_generated)
    return negatives.withColumn("is_random", F.lit(False)).union(
        positives.withColumn("is_random", F.lit(True))
    )


def _sample_corpus_tokens(docs: DataFrame, max_documents: int) -> DataFrame:
    sampled = docs.filter(
        F.pmod(F.xxhash64("doc_id"), max(docs.count(), 1)) < max_documents
    )
    without_secrets = F.regexp_replace(
        "text", f"(?:{ASSIGNMENT_PATTERN})|{ACCESS_KEY_PATTERN}|{HEX_PATTERN}", " "
    )
    tokens = F.regexp_extract_all(
        without_secrets, F.lit(f"{KEY_CHARACTER_PATTERN}{{2,}}"), 0
    )
    return sampled.select(F.explode(tokens).alias("sample")).distinct()


def _generate_identifiers(spark: SparkSession, count: int) -> DataFrame:
    def pseudorandom_int(salt: int, upper_bound: int) -> Column:
        return F.pmod(F.hash("id", F.lit(salt)), upper_bound)

    words = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    phrases = spark.range(count).select(
        F.concat_ws(
            " ", *(words[pseudorandom_int(i, len(IDENTIFIER_WORDS))] for i in range(3))
        ).alias("words"),
        pseudorandom_int(3, 3_000).cast("string").alias("number"),
    )
    camel_case = F.replace(F.initcap("words"), F.lit(" "))
    styles = F.array(
        camel_case,
        F.concat(camel_case, "number"),
        F.translate("words", " ", "_"),
        F.translate("words", " ", "/"),
        F.translate(F.upper("words"), " ", "_"),
        F.translate(F.concat_ws(" ", "words", "number"), " ", "-"),
    )
    return phrases.select(F.explode(styles).alias("sample"))


def _generate_random_keys(spark: SparkSession, count: int) -> DataFrame:
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64_digest = F.base64(F.unhex(digest))
    base64_alphabet = (
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    )

    def translate_digest(alphabet: str) -> Column:
        return F.translate(base64_digest, f"{base64_alphabet}=", alphabet)

    styles = F.array(
        digest,
        F.upper(digest),
        base64_digest,
        translate_digest(string.ascii_letters + string.digits),
        translate_digest(string.ascii_letters + string.digits + "-_"),
        translate_digest(string.ascii_uppercase + string.digits),
        translate_digest(string.ascii_lowercase + string.digits),
    )
    return spark.range(count).select(F.explode(styles).alias("sample"))
