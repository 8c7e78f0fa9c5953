"""Common API for fitting and scoring classifiers, plus the majority baseline and soft-voting ensemble."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from flowgauge.learners.binning import MAX_BINS
from flowgauge.learners.boosting import BoostedTrees
from flowgauge.learners.extra_trees import ExtraTrees
from flowgauge.learners.growing import fit_tree_models
from flowgauge.learners.mllib import Logistic, RandomForest
from flowgauge.session import concurrently
from flowgauge.sources.tables import repartition_small_input


class Classifier(Protocol):
    def score(
        self, df: DataFrame, outputs: Mapping[str, Mapping[str, Column]]
    ) -> DataFrame:
        """Add one column per output with the probability of class 1, applying that output's feature overrides."""


def predicted_class(probability: Column | str) -> Column:
    """Return 1 if the probability of class 1 exceeds 0.5, else 0."""
    return (
        (col(probability) if isinstance(probability, str) else probability) > 0.5
    ).cast("int")


def predict(
    classifier: Classifier, df: DataFrame, probability_col: str = "probability"
) -> DataFrame:
    """Add the class 1 probability as ``probability_col``, and the ``prediction``. Features must not be missing."""
    return classifier.score(df, {probability_col: {}}).withColumn(
        "prediction", predicted_class(probability_col)
    )


@dataclass(frozen=True)
class ConstantModel:
    answer: int

    def score(
        self, df: DataFrame, outputs: Mapping[str, Mapping[str, Column]]
    ) -> DataFrame:
        return df.withColumns(dict.fromkeys(outputs, lit(float(self.answer))))


@dataclass(frozen=True)
class MajorityBaseline:
    """Baseline that always predicts the most frequent training label, or 0 on a tie."""

    def fit_each(
        self, df: DataFrame, sample_filters: Sequence[Column]
    ) -> list[ConstantModel]:
        """Fit one model per sample in a single scan."""
        vote = when(col("label") == 1, 1).otherwise(-1)
        margins = df.agg(
            *(F.sum(when(condition, vote)) for condition in sample_filters)
        ).first()
        return [ConstantModel(int((margin or 0) > 0)) for margin in margins]


@dataclass
class VotingModel:
    members: dict[str, Classifier]

    def poll(
        self, df: DataFrame, outputs: Mapping[str, Mapping[str, Column]]
    ) -> DataFrame:
        """Add each member's probability as ``OUTPUT_MEMBER`` and their unweighted mean as ``OUTPUT``."""
        for name, member in self.members.items():
            df = member.score(
                df,
                {
                    f"{output}_{name}": overrides
                    for output, overrides in outputs.items()
                },
            )
        member_cols = {
            output: [col(f"{output}_{name}") for name in self.members]
            for output in outputs
        }
        return df.withColumns(
            {output: sum(cols) / len(cols) for output, cols in member_cols.items()}
        )

    def score(
        self, df: DataFrame, outputs: Mapping[str, Mapping[str, Column]]
    ) -> DataFrame:
        return self.poll(df, outputs).select(*df.columns, *outputs)


@dataclass(frozen=True)
class SoftVoting:
    """Hyperparameters for an ensemble that averages the probabilities of three different models."""

    extra_trees: ExtraTrees = field(default_factory=ExtraTrees)
    forest: RandomForest = field(default_factory=RandomForest)
    logistic: Logistic = field(default_factory=Logistic)

    def fit(self, df: DataFrame) -> VotingModel:
        members = vars(self)
        return VotingModel(
            dict(zip(members, fit_all(df, [lit(True)], list(members.values()))[0]))
        )


ModelSpec = (
    BoostedTrees | ExtraTrees | RandomForest | Logistic | SoftVoting | MajorityBaseline
)


def fit_all(
    df: DataFrame,
    sample_filters: Sequence[Column],
    specs: Sequence[ModelSpec],
    max_bins: int = MAX_BINS,
) -> list[list[Classifier]]:
    """Fit every model spec on every filtered sample of ``df``, and return the models indexed by sample and spec.

    Boosted and extra trees share passes over the data, and baselines share one scan. Other fits run concurrently.
    """
    unique_specs = list(dict.fromkeys(specs))
    tree_specs = [
        spec for spec in unique_specs if isinstance(spec, BoostedTrees | ExtraTrees)
    ]
    other_specs = [
        spec for spec in unique_specs if spec not in (*tree_specs, MajorityBaseline())
    ]
    other_fits = [
        (sample, spec) for sample in range(len(sample_filters)) for spec in other_specs
    ]
    tree_models, baselines, *other_models = concurrently(
        df.sparkSession,
        lambda: (
            fit_tree_models(df, sample_filters, tree_specs, max_bins=max_bins)
            if tree_specs and sample_filters
            else []
        ),
        lambda: (
            MajorityBaseline().fit_each(df, sample_filters)
            if MajorityBaseline() in unique_specs and sample_filters
            else []
        ),
        *(
            partial(spec.fit, df.filter(sample_filters[sample]))
            for sample, spec in other_fits
        ),
    )
    fitted = dict(zip(other_fits, other_models)) | {
        (sample, MajorityBaseline()): model for sample, model in enumerate(baselines)
    }
    for sample, models in enumerate(tree_models):
        fitted.update(
            {(sample, spec): model for spec, model in zip(tree_specs, models)}
        )
    return [
        [fitted[sample, spec] for spec in specs]
        for sample in range(len(sample_filters))
    ]


def fit(spec: ModelSpec, df: DataFrame, max_bins: int = MAX_BINS) -> Classifier:
    """Fit one model on all of ``df``, which must have ``record_id``, ``label`` and no missing features."""
    return fit_all(df, [lit(True)], [spec], max_bins)[0][0]


@dataclass(frozen=True)
class Holdout:
    """A train/test split, defined by one filter for the records to fit on and one for the records to score."""

    fit_on: Column
    score_on: Column


def score_held_out(
    df: DataFrame, holdouts: Mapping[int | str, Holdout], specs: Mapping[str, ModelSpec]
) -> DataFrame:
    """Fit every model spec on each holdout's training set and score the held-out records.

    Adds ``holdout`` and ``candidate`` (the keys of the two mappings), ``score`` and ``prediction``.
    A holdout with an empty training set predicts class 0.
    """
    train_sizes = df.agg(
        *(count_if(holdout.fit_on) for holdout in holdouts.values())
    ).first()
    sample_filters = {
        name: holdout.fit_on
        for (name, holdout), size in zip(holdouts.items(), train_sizes)
        if size
    }
    fitted = dict(
        zip(
            sample_filters,
            fit_all(df, list(sample_filters.values()), list(specs.values())),
        )
    )
    scored_dfs = []
    for name, holdout in holdouts.items():
        models = fitted.get(name, [ConstantModel(0)] * len(specs))
        scored_df = repartition_small_input(
            df.filter(holdout.score_on), 1 / len(holdouts)
        ).withColumn("holdout", lit(name))
        for candidate, model in zip(specs, models):
            scored_df = model.score(scored_df, {candidate: {}})
        scored_dfs.append(scored_df)
    wide_df = reduce(DataFrame.unionByName, scored_dfs)
    long_df = wide_df.unpivot(
        [*df.columns, "holdout"], list(specs), "candidate", "score"
    )
    return long_df.withColumn("prediction", predicted_class("score"))
