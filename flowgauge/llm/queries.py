"""Jobs that run the corpus operators on a directory of tables, with production settings and compact output."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from flowgauge.llm.embeddings import embedding_components
from flowgauge.llm.entities import ENTITY_TYPES
from flowgauge.llm.licenses import scan_licenses
from flowgauge.llm.main_text import extract_main_text
from flowgauge.llm.mixing import plan_mix
from flowgauge.llm.packing import CAPACITY, pack_pieces
from flowgauge.llm.personal_data import find_personal_data
from flowgauge.llm.quality import BASE_RULES, assess_quality
from flowgauge.llm.simhash import simhash_components
from flowgauge.llm.substrings import remove_repeated_passages
from flowgauge.llm.tokens import tokenize_and_chunk
from flowgauge.llm.toxicity import score_toxicity, train_toxicity_model
from flowgauge.sources.tables import repartition_small_input, table_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return repartition_small_input(spark.read.parquet(table_path(data_dir, name)))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at a cosine similarity of 0.93 or more, and keep the first of each component."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token IDs."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return pack_pieces(
        tokenize_and_chunk(docs, path, CAPACITY)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into as few sequences of 2,048 tokens as possible."""
    return build_packing_manifest(read_corpus_table(spark, data_dir), tokenizer_dir)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and list the rules it fails."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    return assess_quality(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within a Hamming distance of two."""
    components_df = simhash_components(read_corpus_table(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and hash the remaining text."""
    cleaned_df = remove_repeated_passages(read_corpus_table(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages_df).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document needed to reach the target source weights."""
    return plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal data in each document without exposing the matched values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_TYPES
        ),
        sha2(format_spans(filter_spans(*ENTITY_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels and score every document."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = read_corpus_table(spark, data_dir)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report their locations."""
    return scan_licenses(read_corpus_table(spark, data_dir))
