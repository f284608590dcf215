"""Synthetic documents and edge-case rows that every operator must handle."""

import random
import zlib

import duckdb

from tests.support import table

# The trailing column names deliberately collide with columns that the operators create internally.
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score string, spans int, whole int, kept int, count int, label int, length int"
)

EDGE_CASE_TEXTS = {
    -5: None,
    -4: "",
    -3: " \t\r\n ",
    -2: "x",
    -1: "12 345 \x00 !?",
    2**62: "Größe ÉTÉ İ 😀 中文 ▁ ﻿ é <|endoftext|> it's",
}

SYLLABLES = {
    "aa": "ka lo mi tu ren sha vo".split(),
    "bb": "ör zwi pf üm cht eig ß".split(),
    "cc": "ño ez qué ia dor ll ás".split(),
}


def make_synthetic_text(seed, n_words, lang="aa"):
    """Generate ``n_words`` random words from the syllables of a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def documents(spark, texts, langs=None):
    """Build a documents DataFrame from a mapping of document ID to text.

    Non-empty input gets three extra rows: one with a null ID, an exact duplicate,
    and one that reuses an existing ID with truncated text that sorts before the original.
    """
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": (langs or {}).get(doc_id),
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    if rows:
        last_nonempty = next(row for row in reversed(rows) if row["text"])
        rows += [
            {**last_nonempty, "doc_id": None},
            rows[0],
            {**last_nonempty, "text": last_nonempty["text"][:-1]},
        ]
    return table(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def query_duckdb(sql, data_dir):
    """Run a DuckDB query on the recorded corpus and return an Arrow table."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.sql(sql).to_arrow_table()
