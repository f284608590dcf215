"""Encode text with a ``tokenizers`` definition, packing ids as little-endian unsigned 32-bit integers."""

import os
import string
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candlemill.llm.arrays import split_words

ID_TYPE = "<u4"
ID_BYTES = 4
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Limits on the number and length of the words in each Python worker's token id cache.
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_CHARS = 32

# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at 256.
_BYTE_SYMBOLS = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}

# Per-word and full-text encoding of this text differ unless the tokenizer drops whitespace, ignores case,
# splits letters from punctuation and has a byte-level vocabulary.
_PROBE_TEXT = " one  Two\n\nthree\tIt's 12 3, (a) . b\r\nnew york \x0b\x0c Größe, ÉTÉ... aquí! là \u0301x etc.' "


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file. A bare name is resolved against ``$TOKENIZER_DIR``."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def broadcast_tokenizer(spark: SparkSession, name: str) -> Broadcast:
    """Broadcast a tokenizer definition to the executors for use with :func:`get_encoder`."""
    return spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path(name)).read_text("utf-8")}
    )


def get_encoder(tokenizer_broadcast: Broadcast) -> "Encoder":
    """Return the worker's encoder, stored on the broadcast value so that its cache is reused across tasks."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = Encoder(
            tokenizer_broadcast.value["definition"]
        )
    return tokenizer_broadcast.value["encoder"]


class Encoder:
    """Encodes texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops whitespace gives a word the same ids in any context, so each distinct word is
    encoded only once. If this does not hold for a probe text, the encoder falls back to full-text encoding.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}
        self._by_word = self._encode_words(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._encode_text(_PROBE_TEXT)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each non-null text and append ``end_id``."""
        if self._by_word:
            ids = self._encode_words(texts)
        else:
            ids = pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, _pack_ids([end_id]), b"")

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        get_cached = self._known.get
        ids = [
            get_cached(word) or self._learn(word)
            for word in words.distinct.to_numpy(zero_copy_only=False)
        ]
        return words.replaced_by(pa.array(ids, pa.binary()))

    def _learn(self, word: str) -> bytes:
        """Encode and cache a word. Latin words skip normalisation and pre-tokenisation, the slowest steps."""
        stem = word.rstrip(string.punctuation)
        if not (stem.isalpha() and (stem.isascii() or max(stem) <= "ÿ")):
            ids = self._encode_text(word)
        elif punctuation := word[len(stem) :]:
            get_cached = self._known.get
            return (get_cached(stem) or self._learn(stem)) + (
                get_cached(punctuation) or self._learn(punctuation)
            )
        else:
            symbols = word.lower()
            if not word.isascii():
                symbols = symbols.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
            ids = _pack_ids([token.id for token in self._tokenize(symbols)])
        if len(self._known) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_CHARS:
            self._known[word] = ids
        return ids

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
