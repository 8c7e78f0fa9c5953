"""Train/validation/test splits (stratified or time-based) and stratified cross-validation folds."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, get, lit, when

from flowgauge.domain import LONGEST_LAG, SEED
from flowgauge.functions.clock import hours, wall_time
from flowgauge.functions.columns import first_matching_name
from flowgauge.modeling.records import read_labeled_records
from flowgauge.operators.ordering import value_at_position, compute_cumulative_counts
from flowgauge.operators.strata import StratifiedSplit, stratify
from flowgauge.sources.workspace import Workspace

SPLITS = ("train", "validation", "test")
FOLDS = 5


def _compute_holdout_sizes(normal: int, high: int, divisor: int) -> tuple[int, int]:
    """Return the per-class sizes of a holdout containing ``1 / divisor`` of the records.

    The total size is rounded up, and the proportional class 1 count is rounded half up.
    """
    total_rows = normal + high
    holdout_rows = -(-total_rows // divisor)
    holdout_high = (
        (2 * holdout_rows * high + total_rows) // (2 * total_rows) if total_rows else 0
    )
    return holdout_rows - holdout_high, holdout_high


def split_sizes(normal: int, high: int) -> list[tuple[int, int, int]]:
    """Return the sizes of ``SPLITS`` per class: 20% for test and 25% of the remainder for validation."""
    test = _compute_holdout_sizes(normal, high, 5)
    validation = _compute_holdout_sizes(normal - test[0], high - test[1], 4)
    return [
        (class_rows - v - t, v, t)
        for class_rows, v, t in zip((normal, high), validation, test)
    ]


def compute_stratified_split(records: DataFrame) -> StratifiedSplit:
    """Compute a stratified assignment of valid records to ``SPLITS``."""
    return stratify(records, f"split:{SEED}", split_sizes)


def with_split(records: DataFrame, split: StratifiedSplit | None = None) -> DataFrame:
    """Add ``split_name`` using ``split``, computing a new stratified split if none is given."""
    split_index = (split or compute_stratified_split(records)).part()
    return records.withColumn("split_name", get(lit(list(SPLITS)), split_index))


def split_counts(split: StratifiedSplit) -> dict[str, dict]:
    """Return the row and class counts of each split for reporting."""
    counts = zip(SPLITS, *split.sizes)
    return {
        name: {"rows": normal + high, "class_counts": {"0": normal, "1": high}}
        for name, normal, high in counts
    }


def is_test() -> Column:
    return col("split_name") == "test"


def assign_folds(records: DataFrame, num_folds: int = FOLDS) -> Column:
    """Return each record's 1-based fold number. Fold sizes differ by at most one, overall and per class."""

    def compute_fold_sizes(normal: int, high: int) -> list[list[int]]:
        """Compute per-class fold sizes round-robin, with class 1 continuing where class 0 ended."""
        ranges = (range(normal), range(normal, normal + high))
        return [
            [
                len(r[(fold - r.start) % num_folds :: num_folds])
                for fold in range(num_folds)
            ]
            for r in ranges
        ]

    return stratify(records, f"folds:{SEED}", compute_fold_sizes).part() + 1


def with_time_split(records: DataFrame, output_col: str = "split_name") -> DataFrame:
    """Add a chronological split with cutoffs at 60% and 80% of the records, each followed by a ``gap``.

    The gap equals the longest lag, which prevents leakage from an earlier split through lag features.
    """
    counts = compute_cumulative_counts(
        records.select(lit("all").alias("scope"), "date_time"), ["scope"], "date_time"
    )
    positions = (f"({fifths} * total + 4) div 5 - 1" for fifths in (3, 4))
    train_end, val_end = map(
        wall_time,
        counts.agg(*(value_at_position("date_time", p) for p in positions)).first(),
    )
    time = col("date_time")
    train_gap, val_gap = (
        (time > cutoff) & (time <= cutoff + hours(LONGEST_LAG))
        for cutoff in (train_end, val_end)
    )
    conditions = {
        "gap": train_gap | val_gap,
        "train": time <= train_end,
        "validation": time <= val_end,
    }
    return records.withColumn(output_col, first_matching_name(conditions, "test"))


def describe_split(split_df: DataFrame) -> DataFrame:
    """Return the row count, class share and balanced class weight per split and class."""
    split_names = explode(
        array("split_name", when(~is_test(), "train_plus_validation"))
    )
    grouped = (
        split_df.select(split_names.alias("split_name"), "label")
        .dropna()
        .groupBy("split_name", "label")
    )
    split_window = Window.partitionBy("split_name")
    class_rows = col("class_rows")
    split_rows = F.sum("class_rows").over(split_window)
    return grouped.agg(count("*").alias("class_rows")).withColumns(
        {
            "split_rows": split_rows,
            "class_share": class_rows / split_rows,
            "class_weight": split_rows / (count("*").over(split_window) * class_rows),
        }
    )


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Randomly split records into stratified train, validation and test sets of exact sizes."""
    records = read_labeled_records(spark, data_dir)
    split = compute_stratified_split(records)
    workspace = Workspace(spark, out_dir)
    workspace.write_document("split.json", asdict(split))
    return workspace.table("split").replace(
        with_split(records, split).select("record_id", "label", "split_name")
    )


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sizes, class shares and class weights for each split and for train plus validation."""
    return describe_split(with_split(read_labeled_records(spark, data_dir)))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign records to five stratified folds of equal size."""
    records = read_labeled_records(spark, data_dir)
    return records.select("record_id", "label", assign_folds(records).alias("fold"))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records chronologically, with gaps to prevent leakage between splits."""
    return with_time_split(read_labeled_records(spark, data_dir)).select(
        "record_id", "date_time", "split_name"
    )
