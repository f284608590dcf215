"""Read and write a tokenised corpus as compressed binary shards with random access for training loaders.

A dataset is a folder with the shard files (see :mod:`candlemill.llm.shard_format`) under ``shards``, and
the Parquet table ``documents``, which indexes each document's ids. Every task attempt writes to a unique
file name and only files listed in the index are read, so task retries cannot create duplicates.
"""

import uuid
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    BATCH_BYTES,
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
)
from candlemill.llm.corpus import get_document_texts
from candlemill.llm.shard_format import BLOCK_IDS, ShardReader, ShardWriter
from candlemill.llm.tokens import (
    DEFAULT_TOKENIZER,
    ID_BYTES,
    get_encoder,
    broadcast_tokenizer,
)
from candlemill.session import get_shuffle_partitions

DOCUMENT_INDEX_SCHEMA = "doc_id long, file string, position long, n_tokens long"
DOCUMENT_TOKENS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int = 2,
    tokenizer: str = DEFAULT_TOKENIZER,
    n_shards: int | None = None,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new dataset sorted by ``doc_id``.

    ``path`` is an absolute path or URI accessible to both Spark and PyArrow on every executor. Documents
    are range-partitioned into ``n_shards`` files, by default one per shuffle partition. A null or
    empty text is stored as just ``end_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"from-{first_batch['doc_id'][0]}-{uuid.uuid4().hex}.tokens"
        fs, folder = FileSystem.from_uri(f"{path}/shards")
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{file_name}") as file:
            writer = ShardWriter(file, block_ids)
            for batch in split_batches_by_bytes(chain([first_batch], batches)):
                ids = get_encoder(tokenizer_broadcast).encode(batch["text"], end_id)
                n_tokens = pc.binary_length(ids).cast(pa.int64()).to_numpy() // ID_BYTES
                position = writer.n_ids + lengths_to_offsets(n_tokens)[:-1]
                writer.write(b"".join(ids.to_pylist()))
                index_columns = {
                    "file": pa.repeat(file_name, len(batch)),
                    "position": position,
                    "n_tokens": n_tokens,
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **index_columns})
            writer.finish()

    n_shards = n_shards or get_shuffle_partitions(docs.sparkSession)
    shards = get_document_texts(docs).repartitionByRange(n_shards, "doc_id")
    index = shards.sortWithinPartitions("doc_id").mapInArrow(
        write_shard, DOCUMENT_INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from a sharded dataset.

    ``start`` is the document's global token offset. ``ids`` are little-endian unsigned 32-bit integers.
    """
    index = spark.read.schema(DOCUMENT_INDEX_SCHEMA).parquet(f"{path}/documents")

    def read_documents(batches: Batches) -> Batches:
        fs, folder = FileSystem.from_uri(f"{path}/shards")
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows, n_bytes = [], 0
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with fs.open_input_file(f"{folder}/{file_name}") as file:
                reader = ShardReader(file)
                for entry in file_entries:
                    ids = reader.read(entry["position"], entry["n_tokens"])
                    rows.append(
                        {key: entry[key] for key in ("doc_id", "start", "n_tokens")}
                        | {"ids": ids}
                    )
                    if (n_bytes := n_bytes + len(ids)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    index_with_offsets = index.join(F.broadcast(_compute_file_offsets(index)), "file")
    return index_with_offsets.withColumn(
        "start", F.col("file_start") + F.col("position")
    ).mapInArrow(read_documents, DOCUMENT_TOKENS_SCHEMA)


def _compute_file_offsets(index: DataFrame) -> DataFrame:
    """Return one row per shard file with its global token offset."""
    sizes = index.groupBy("file").agg(
        F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n_tokens")
    )
    ordered = sizes.toArrow().sort_by("first")
    offsets = lengths_to_offsets(ordered["n_tokens"].to_numpy())[:-1]
    return index.sparkSession.createDataFrame(
        pa.table({"file": ordered["file"], "file_start": offsets})
    )
