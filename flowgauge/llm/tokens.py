"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from flowgauge.llm.columns import null_to_empty
from flowgauge.session import ship_package
from flowgauge.sources import files

ID_BYTES = 4
WORD_CACHE_SIZE = 600_000
_DOCUMENT_BATCH_SIZE = 512
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,;:!?#$%&*]*)")
_PROBE_TEXT = f" The  quick!!\nfox's 12 34\t. , New york,\r\n{_LATIN_LETTERS}.,;:!?#$%&* \x0b\x0c- - "


def _pack_token_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _tokenize(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_token_ids(
        tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids
    )


class _WordTokenCache(dict):
    """Cache of packed token ids, keyed by word.

    Normalization and pre-tokenization dominate tokenizer run time. Plain words need no splitting, so
    they go directly to the tokenizer's model after a per-character mapping that reproduces both steps.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = tokenizer.normalizer.normalize_str
        self.spellings = [
            "".join(part for part, _ in pre_tokenize(normalize(chr(code))))
            for code in range(256)
        ]

    def __missing__(self, word: bytes) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word.decode(errors="replace")):
            tokens = self.tokenize(match[1].translate(self.spellings))
            ids = (
                _pack_token_ids([token.id for token in tokens])
                + self[match[2].encode()]
            )
        else:
            ids = _tokenize(self.tokenizer, word)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > WORD_CACHE_SIZE:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


class TextEncoder:
    """Encodes UTF-8 text as little-endian 32-bit token ids.

    A tokenizer that discards whitespace gives a word the same ids regardless of context. If a probe
    text confirms this, each distinct word is tokenized once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.words = (
            _WordTokenCache(tokenizer)
            if None not in (tokenizer.normalizer, tokenizer.pre_tokenizer)
            else None
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        ).encode()
        self.by_word = self.words is not None and self.words.encode(probe) == _tokenize(
            tokenizer, probe
        )

    def encode(self, text: bytes) -> bytes:
        return (
            self.words.encode(text) if self.by_word else _tokenize(self.tokenizer, text)
        )


def _read_tokenizer_json(spark: SparkSession, path: str) -> str:
    return (
        files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    ).decode()


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split the ids into chunks of at most ``max_tokens``.

    ``tokenizer_path`` is a local path or Spark-readable URL to a ``tokenizers`` JSON file. Each chunk
    has ``doc_id``, ``piece`` (chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit). A null or empty text produces only ``eos_id``. Rows are chunked
    independently, including those with null or duplicate ids. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("A piece needs room for at least one token.")
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        _read_tokenizer_json(spark, tokenizer_path)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_broadcast.value)
        packed_eos = _pack_token_ids([eos_id])
        chunk_bytes = max_tokens * ID_BYTES
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                sub_batch = batch.slice(offset, _DOCUMENT_BATCH_SIZE)
                chunks = []
                for row, text in enumerate(sub_batch["text"]):
                    ids = encoder.encode(text.as_py()) + packed_eos
                    chunks += [
                        (row, start // chunk_bytes, ids[start : start + chunk_bytes])
                        for start in range(0, len(ids), chunk_bytes)
                    ]
                rows, chunk_indices, ids = zip(*chunks)
                columns = [
                    sub_batch["doc_id"].take(list(rows)),
                    pa.array(chunk_indices, pa.int32()),
                    pa.array(ids),
                ]
                yield pa.record_batch(columns, names=["doc_id", "piece", "ids"])

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        null_to_empty(text_col).cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition, "doc_id LONG, piece INT, ids BINARY"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"octet_length(ids) div {ID_BYTES} AS length",
        "ids",
    )
