"""Feature standardization and one-hot weather encoding, fitted on training records only."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    from_json,
    lit,
    transform,
    when,
)

from flowgauge.domain import FEATURES, NUMERIC_FEATURES, WEATHER
from flowgauge.session import concurrently


class NoTrainingRecordsError(ValueError):
    """Raised when fitting a model on an empty training set."""


def feature_columns(overrides: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """Return the feature columns in model order, with any ``overrides`` applied."""
    return {name: col(name) for name in FEATURES} | dict(overrides or {})


@dataclass(frozen=True)
class Encoder:
    """Mean and population standard deviation of each numeric feature, and the sorted weather categories."""

    means: list[float]
    deviations: list[float]
    categories: list[str]

    def standardized(self, features: Mapping[str, Column]) -> dict[str, Column]:
        scaling_params = zip(NUMERIC_FEATURES, self.means, self.deviations)
        return {
            name: (features[name] - mean) / std for name, mean, std in scaling_params
        }

    def _learned(self) -> Column:
        """Return the weather categories as a single array literal, regardless of cardinality."""
        return from_json(lit(json.dumps(self.categories)), "ARRAY<STRING>")

    def indicators(self, features: Mapping[str, Column]) -> Column:
        """One-hot encode the weather category. Unseen categories encode as all zeros."""
        return transform(
            self._learned(),
            lambda category: (features[WEATHER] == category).cast("int"),
        )

    def weather_index(self, features: Mapping[str, Column]) -> Column:
        """Return the zero-based index of the weather category, or ``len(categories)`` if it is unseen."""
        position = array_position(self._learned(), features[WEATHER])
        return when(position > 0, position - 1).otherwise(len(self.categories))

    def input_names(self) -> list[str]:
        return [
            *NUMERIC_FEATURES,
            *(f"{WEATHER}={category}" for category in self.categories),
        ]


def learn_encoders(df: DataFrame) -> dict[int, Encoder]:
    """Fit an encoder for each ``sample`` ID in ``df``, which must have no missing features."""
    stat_exprs = (
        expr(f"array(avg({n}), stddev_pop({n}), min({n}), max({n})) AS {n}")
        for n in NUMERIC_FEATURES
    )
    stats_rows, category_rows = concurrently(
        df.sparkSession,
        df.groupBy("sample").agg(*stat_exprs).collect,
        df.select("sample", WEATHER).distinct().collect,
    )
    categories = {
        row["sample"]: sorted(
            v for sample, v in category_rows if sample == row["sample"]
        )
        for row in stats_rows
    }
    return {
        row["sample"]: Encoder(*_compute_scaling_params(row), categories[row["sample"]])
        for row in stats_rows
    }


def learn_encoder(df: DataFrame) -> Encoder | None:
    """Fit one encoder on all of ``df``, or return ``None`` if it is empty."""
    return learn_encoders(df.withColumn("sample", lit(0))).get(0)


def _compute_scaling_params(stats: Row) -> tuple[list[float], list[float]]:
    means, stds = [], []
    for name in NUMERIC_FEATURES:
        mean, std, min_value, max_value = stats[name]
        # Detect constant features by min and max, because the standard deviation may contain rounding noise.
        is_scalable = min_value < max_value and 0 < std < math.inf
        means.append(mean if min_value < max_value else min_value)
        stds.append(std if is_scalable else 1.0)
    return means, stds
