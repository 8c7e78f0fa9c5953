"""Filter feature records for modeling and encode them as model inputs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowgauge.domain import FEATURES, NUMERIC_FEATURES, REFERENCE_BATCH, TARGET
from flowgauge.functions.columns import is_present, alias_columns
from flowgauge.learners.encoding import Encoder, feature_columns, learn_encoder
from flowgauge.sources.tables import read_table
from flowgauge.sources.workspace import Workspace


def is_complete(records: DataFrame) -> Column:
    """Return a predicate for records that can be scored, meaning no feature is null or non-finite."""
    return is_present(records, *FEATURES)


def filter_labeled_records(records: DataFrame) -> DataFrame:
    """Return the complete records whose target is 0 or 1, with the target copied to ``label``."""
    return records.filter(is_complete(records) & col(TARGET).isin(0, 1)).withColumn(
        "label", col(TARGET)
    )


def read_labeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labeled_records(read_table(spark, data_dir, "feature_records"))


def encode(records: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the standardized numeric features and one-hot ``weather_indicators`` for each complete record."""
    features = feature_columns()
    return records.filter(is_complete(records)).select(
        "record_id",
        *alias_columns(encoder.standardized(features)),
        encoder.indicators(features).alias("weather_indicators"),
    )


def load_encoder(workspace: Workspace) -> Encoder | None:
    """Load the encoder saved by :func:`encode_features`, so that new records are encoded consistently."""
    saved = workspace.read_document("encoder.json")
    return saved and Encoder(**saved)


def encode_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize numeric features and one-hot encode the weather, using an encoder fitted on the reference batch."""
    records = read_table(spark, data_dir, "feature_records")
    encoder = learn_encoder(
        records.filter((col("batch_name") == REFERENCE_BATCH) & is_complete(records))
    )
    if encoder is None:
        ones = [1.0] * len(NUMERIC_FEATURES)
        return encode(records.filter(lit(False)), Encoder(ones, ones, []))
    Workspace(spark, out_dir).write_document("encoder.json", asdict(encoder))
    return encode(records, encoder)
