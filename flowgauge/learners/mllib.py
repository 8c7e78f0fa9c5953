"""Random forest and logistic regression, fitted by MLlib on the encoded features."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, get, lit

from flowgauge.domain import FEATURES, SEED
from flowgauge.functions.columns import alias_columns
from flowgauge.learners.encoding import (
    Encoder,
    NoTrainingRecordsError,
    feature_columns,
    learn_encoder,
)
from flowgauge.learners.trees import balanced_class_weights
from flowgauge.session import concurrently, materialize

_LEAST_RECORDS_PER_TASK = 2_000
_MOST_RECORDS_PER_TASK = 500_000
# MLlib stores a bootstrap count and a node ID per record and tree, and reads both at every level.
_MOST_DRAWS_PER_TASK = 22_000_000
_TASKS_FOR_MEDIUM_INPUTS = 8
_COLUMN_PARAMS = {
    "featuresCol": "inputs",
    "weightCol": "weight",
    "probabilityCol": "chances",
    "rawPredictionCol": "raw_chances",
    "predictionCol": "likelier_class",
}


def _nominal_metadata(values: int) -> dict:
    """Build column metadata that tells MLlib the number of categories, even if some are absent from the data."""
    return {"ml_attr": {"type": "nominal", "num_vals": values}}


def _with_feature_vector(
    df: DataFrame, encoder: Encoder, features: Mapping[str, Column]
) -> DataFrame:
    """Add the feature vector ``inputs``, ordered by the encoder's ``input_names`` and sparse when that is smaller."""
    numeric_cols = {
        f"input_{name}": value for name, value in encoder.standardized(features).items()
    }
    index_col = encoder.weather_index(features).alias(
        "input_index", metadata=_nominal_metadata(len(encoder.categories) + 1)
    )
    indexed_df = df.select("*", *alias_columns(numeric_cols), index_col)
    one_hot = OneHotEncoder(inputCol="input_index", outputCol="input_weather").fit(
        indexed_df
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "input_weather"],
        outputCol="inputs",
        handleInvalid="keep",
    )
    return assembler.transform(one_hot.transform(indexed_df)).select(
        *df.columns, "inputs"
    )


@dataclass
class MllibModel:
    """A fitted MLlib classifier and its feature encoder."""

    encoder: Encoder
    model: Model

    def score(
        self, df: DataFrame, outputs: Mapping[str, Mapping[str, Column]]
    ) -> DataFrame:
        """Add one probability column per output, applying that output's feature overrides."""
        for name, overrides in outputs.items():
            encoded_df = _with_feature_vector(
                df, self.encoder, feature_columns(overrides)
            )
            probability = vector_to_array("chances")[1]
            df = self.model.transform(encoded_df).select(
                *df.columns, probability.alias(name)
            )
        return df


def _prepare_training_data(
    df: DataFrame, records_per_task: float = _MOST_RECORDS_PER_TASK
) -> tuple[Encoder, DataFrame, int]:
    """Return the fitted encoder, the encoded records with balanced class weights, and the row count.

    MLlib samples by row position, so records are partitioned and sorted by ID. The same records
    then produce the same model regardless of storage layout or number of cores.
    """
    spark = df.sparkSession
    class_counts_df = df.agg(*(count_if(col("label") == label) for label in (0, 1)))
    encoder, class_counts = concurrently(
        spark, lambda: learn_encoder(df), class_counts_df.first
    )
    if encoder is None:
        raise NoTrainingRecordsError("There are no usable records to fit on.")
    num_rows = sum(class_counts)
    num_partitions = max(
        min(_TASKS_FOR_MEDIUM_INPUTS, num_rows / _LEAST_RECORDS_PER_TASK),
        num_rows / records_per_task,
    )
    partitioned_df = df.select("record_id", "label", *FEATURES).repartition(
        math.ceil(num_partitions), "record_id"
    )
    train_df = _with_feature_vector(
        partitioned_df.sortWithinPartitions("record_id"), encoder, feature_columns()
    ).select(
        "inputs",
        col("label").cast("double").alias("label", metadata=_nominal_metadata(2)),
        get(lit(balanced_class_weights(class_counts).tolist()), col("label")).alias(
            "weight"
        ),
    )
    return encoder, materialize(train_df), num_rows


@dataclass(frozen=True)
class RandomForest:
    """Hyperparameters for a class-balanced random forest in which each tree is trained on a bootstrap sample."""

    trees: int = 220
    max_depth: int = 8

    def fit(self, df: DataFrame) -> MllibModel:
        encoder, train_df, _ = _prepare_training_data(
            df, min(_MOST_RECORDS_PER_TASK, _MOST_DRAWS_PER_TASK / self.trees)
        )
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            cacheNodeIds=True,
            seed=SEED,
            **_COLUMN_PARAMS,
        )
        return MllibModel(encoder, forest.fit(train_df))


@dataclass(frozen=True)
class Logistic:
    """Hyperparameters for minimizing class-balanced log loss plus ``penalty / 2`` times the squared coefficients."""

    penalty: float = 1.0
    max_iter: int = 1000

    def fit(self, df: DataFrame) -> MllibModel:
        encoder, train_df, num_rows = _prepare_training_data(df)
        # Scale the penalty by the row count: MLlib minimizes the mean loss, and the weights sum to that count.
        regression = LogisticRegression(
            regParam=self.penalty / num_rows,
            standardization=False,
            maxIter=self.max_iter,
            tol=1e-12,
            **_COLUMN_PARAMS,
        )
        return MllibModel(encoder, regression.fit(train_df))
