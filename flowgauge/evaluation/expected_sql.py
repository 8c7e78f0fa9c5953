"""DuckDB reference queries that the tests use to compute each evaluation job's expected output."""

from flowgauge.domain import NUMERIC_FEATURES

_VALID_PREDICTIONS = (
    "(SELECT * FROM predictions WHERE label IN (0, 1) AND prediction IN (0, 1))"
)
_TEST_PREDICTIONS = f"(SELECT * FROM {_VALID_PREDICTIONS} WHERE split_name = 'test')"
_CV_PREDICTIONS = (
    f"(SELECT * FROM {_VALID_PREDICTIONS} WHERE split_name = 'cv' AND fold IS NOT NULL)"
)


def _conditional_rate(predicate: str, row_filter: str) -> str:
    return f"coalesce(avg(({predicate})::INT) FILTER ({row_filter}), 0)"


def _f1(pos_label: str) -> str:
    tp = f"count(*) FILTER (label = {pos_label} AND prediction = {pos_label})"
    return f"coalesce(2 * {tp} / nullif(sum((label = {pos_label})::INT + (prediction = {pos_label})::INT), 0), 0)"


def _per_class_metrics(relation: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, class, {_conditional_rate("label = class", "prediction = class")} AS "precision",
            {_conditional_rate("prediction = class", "label = class")} AS recall, {_f1("class")} AS f1,
            count(*) FILTER (label = class) AS support, bool_or(class IN (label, prediction)) AS occurs,
            avg((label = prediction)::INT) AS accuracy
        FROM (SELECT *, unnest([0, 1]) AS class FROM {relation}) GROUP BY {keys}, class)"""


def _metrics(relation: str, keys: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT {keys}, max(accuracy) AS accuracy, avg(recall) FILTER (support > 0) AS balanced_accuracy,
                avg("precision") FILTER (occurs) AS precision_macro, avg(recall) FILTER (occurs) AS recall_macro,
                avg(f1) FILTER (occurs) AS f1_macro, sum("precision" * support) / sum(support) AS precision_weighted,
                sum(recall * support) / sum(support) AS recall_weighted, sum(f1 * support) / sum(support) AS f1_weighted
            FROM {_per_class_metrics(relation, keys)} GROUP BY {keys})
        LEFT JOIN (
            SELECT {keys}, (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
                / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
            FROM (
                SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
                FROM {relation} WHERE isfinite(score))
            GROUP BY {keys}) USING ({keys}))"""


EVALUATION_REPORT = f"""
SELECT *, coalesce(metric_value >= 0.975 - 1e-9, false) AS passes
FROM {_metrics(_TEST_PREDICTIONS, "run_id")} UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE run_id)))"""

CROSS_VALIDATION_SUMMARY = f"""
SELECT run_id, metric, fold, fold_value, avg(fold_value) OVER w AS fold_mean, stddev_pop(fold_value) OVER w AS fold_std
FROM {_metrics(_CV_PREDICTIONS, "run_id, fold")}
    UNPIVOT INCLUDE NULLS (fold_value FOR metric IN (COLUMNS(* EXCLUDE (run_id, fold))))
WINDOW w AS (PARTITION BY run_id, metric)"""

CONFUSION_MATRIX = f"""
SELECT run_id, cell // 2 AS label, cell % 2 AS prediction,
    count(*) FILTER (2 * t.label + t.prediction = cell) AS cell_count,
    {_conditional_rate("t.prediction = cell % 2", "t.label = cell // 2")} AS label_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM {_TEST_PREDICTIONS}) t GROUP BY run_id, cell"""

CLASSIFICATION_REPORT = f"""
WITH classes AS {_per_class_metrics(_TEST_PREDICTIONS, "run_id")}
SELECT run_id, ['normal traffic', 'high traffic'][class + 1] AS row_name, "precision", recall, f1, support, accuracy
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id"""

CLASS_BALANCE_CHECK = f"""
SELECT run_id, min(least("precision", recall, f1)) AS weakest_value,
    max("precision") - min("precision") AS precision_gap, max(recall) - min(recall) AS recall_gap,
    max(f1) - min(f1) AS f1_gap, greatest(precision_gap, recall_gap, f1_gap) < 0.05 - 1e-9 AS is_balanced,
    f1_gap >= 0.05 - 1e-9 AS f1_warning
FROM {_per_class_metrics(_TEST_PREDICTIONS, "run_id")} GROUP BY run_id"""

BASELINE_COMPARISON = f"""
WITH majority AS (
    SELECT run_id, coalesce(avg(label) FILTER (split_name <> 'test') > 0.5, false)::INT AS majority_class
    FROM {_VALID_PREDICTIONS} GROUP BY run_id),
constant AS (SELECT run_id, label, majority_class AS prediction, score FROM {_TEST_PREDICTIONS} JOIN majority USING (run_id))
SELECT run_id, majority_class, m.accuracy, m.f1_weighted, b.accuracy AS baseline_accuracy,
    b.f1_weighted AS baseline_f1_weighted, m.accuracy - b.accuracy AS accuracy_gain,
    m.f1_weighted - b.f1_weighted AS f1_weighted_gain
FROM majority JOIN {_metrics(_TEST_PREDICTIONS, "run_id")} m USING (run_id)
JOIN {_metrics("constant", "run_id")} b USING (run_id)"""

_GATE_CHECKS = {
    "accuracy_above_minimum": "t.accuracy >= lowest",
    "precision_macro_above_minimum": "precision_macro >= lowest",
    "recall_macro_above_minimum": "recall_macro >= lowest",
    "balanced_accuracy_above_minimum": "balanced_accuracy >= lowest",
    "weighted_f1_above_minimum": "t.f1_weighted >= lowest",
    "macro_f1_above_minimum": "f1_macro >= lowest",
    "roc_auc_above_minimum": "roc_auc >= lowest",
    "per_class_metrics_above_minimum": "weakest_value >= lowest",
    "cv_accuracy_above_minimum": "cv_accuracy >= lowest",
    "cv_f1_macro_above_minimum": "cv_f1 >= lowest",
    "cv_f1_macro_stability_within_limit": "cv_spread <= 0.03 + 1e-9",
    "accuracy_beats_baseline_margin": "accuracy_gain >= 0.20 - 1e-9",
    "validation_reference_available": "validated IS NOT NULL",
    "test_score_not_suspiciously_higher_than_validation": "t.accuracy <= validated + 0.03 + 1e-9",
}
_FAILED_CHECKS = ", ".join(
    f"CASE WHEN ({expr}) IS NOT TRUE THEN '{name}' END"
    for name, expr in _GATE_CHECKS.items()
)

QUALITY_GATE = f"""
WITH folds AS (
    SELECT run_id, avg(accuracy) AS cv_accuracy, avg(f1_macro) AS cv_f1, stddev_pop(f1_macro) AS cv_spread
    FROM {_metrics(_CV_PREDICTIONS, "run_id, fold")} GROUP BY run_id),
validation AS (
    SELECT run_id, avg((label = prediction)::INT) AS validated FROM {_VALID_PREDICTIONS}
    WHERE split_name = 'validation' GROUP BY run_id),
checked AS (
    SELECT run_id, list_filter([{_FAILED_CHECKS}], lambda c: c IS NOT NULL) AS failed_checks
    FROM (SELECT *, 0.975 - 1e-9 AS lowest FROM {_metrics(_TEST_PREDICTIONS, "run_id")}) t
    JOIN ({CLASS_BALANCE_CHECK}) USING (run_id) JOIN ({BASELINE_COMPARISON}) USING (run_id)
    LEFT JOIN folds USING (run_id) LEFT JOIN validation USING (run_id))
SELECT *, len(failed_checks) = 0 AS passed, if(passed, 'accept_candidate_model', 'reject_candidate_model') AS decision
FROM checked"""

MISCLASSIFIED_RECORDS = f"""
SELECT prediction_id, run_id, record_id, score, if(label = 0, 'false_positive', 'false_negative') AS error_kind,
    count(*) OVER (PARTITION BY run_id, label, prediction) AS kind_count,
    kind_count / count(*) OVER (PARTITION BY run_id, label) AS kind_rate
FROM {_TEST_PREDICTIONS} QUALIFY label <> prediction"""

COST_BENEFIT_REPORT = f"""
SELECT *, 5 * tp + tn - 4 * fp - 3 * fn AS model_value, (tp + fn > tn + fp)::INT AS majority_class,
    if(majority_class = 1, 5 * (tp + fn) - 4 * (tn + fp), tn + fp - 3 * (tp + fn)) AS majority_value,
    model_value - majority_value AS incremental_value, incremental_value > 0 AS beats_majority
FROM (
    SELECT run_id, count(*) FILTER (label + prediction = 0) AS tn, count(*) FILTER (label < prediction) AS fp,
        count(*) FILTER (label > prediction) AS fn, count(*) FILTER (label + prediction = 2) AS tp
    FROM {_TEST_PREDICTIONS} GROUP BY run_id)"""

LEAKAGE_CHECK = """
WITH marked AS (
    SELECT *, bool_or(split_name <> 'test') OVER (PARTITION BY run_id, record_id) AS seen FROM predictions),
counted AS (
    SELECT run_id, count(DISTINCT record_id) FILTER (split_name = 'test') AS test_records,
        count(DISTINCT record_id) FILTER (split_name = 'test' AND seen) AS leaked_records
    FROM marked GROUP BY run_id)
SELECT counted.*,
    coalesce(list_has_any(feature_columns, ['traffic_volume', 'high_traffic']), false) AS target_in_features,
    leaked_records = 0 AND NOT target_in_features AS passed
FROM counted LEFT JOIN model_runs USING (run_id)"""

_SUBGROUP_ROWS = f"""(
    SELECT run_id, label, prediction, unnest(['hour_band_proxy', 'weather_main_proxy']) AS grouping_name,
        unnest([
            CASE WHEN hour < 0 THEN 'unknown' WHEN hour <= 5 THEN 'night' WHEN hour <= 10 THEN 'morning'
                 WHEN hour <= 15 THEN 'midday' WHEN hour <= 20 THEN 'evening' WHEN hour <= 23 THEN 'late'
                 ELSE 'unknown' END,
            coalesce(weather_main, 'unknown')]) AS group_name
    FROM {_TEST_PREDICTIONS} JOIN feature_records USING (record_id))"""
_RECALL = _conditional_rate("prediction = 1", "label = 1")
_FALSE_ALARMS = _conditional_rate("prediction = 1", "label = 0")

SUBGROUP_METRICS = f"""
SELECT run_id, grouping_name, group_name, count(*) AS row_count, avg((label = prediction)::INT) AS accuracy,
    {_conditional_rate("label = 1", "prediction = 1")} AS "precision", {_RECALL} AS recall, {_f1("1")} AS f1,
    {_FALSE_ALARMS} AS false_positive_rate, {_conditional_rate("prediction = 0", "label = 1")} AS false_negative_rate
FROM {_SUBGROUP_ROWS} GROUP BY ALL"""

FAIRNESS_AUDIT = f"""
WITH gaps AS (
    SELECT run_id, grouping_name, max(accuracy) - min(accuracy) AS accuracy_gap,
        max("precision") - min("precision") AS precision_gap, max(recall) - min(recall) AS recall_gap,
        max(f1) - min(f1) AS f1_gap, recall_gap AS true_positive_rate_gap,
        max(false_positive_rate) - min(false_positive_rate) AS false_positive_rate_gap,
        max(false_negative_rate) - min(false_negative_rate) AS false_negative_rate_gap,
        greatest(accuracy_gap, precision_gap, recall_gap, f1_gap, false_positive_rate_gap,
                 false_negative_rate_gap) - 1e-9 AS top
    FROM ({SUBGROUP_METRICS}) GROUP BY run_id, grouping_name)
SELECT * EXCLUDE top,
    CASE WHEN accuracy_gap >= top THEN 'accuracy_gap' WHEN precision_gap >= top THEN 'precision_gap'
         WHEN recall_gap >= top THEN 'recall_gap' WHEN f1_gap >= top THEN 'f1_gap'
         WHEN false_positive_rate_gap >= top THEN 'false_positive_rate_gap'
         ELSE 'false_negative_rate_gap' END AS largest_gap_metric,
    greatest(recall_gap, false_positive_rate_gap) AS equalized_odds_gap,
    bool_and(equalized_odds_gap < 0.15 - 1e-9) OVER (PARTITION BY run_id) AS run_balanced
FROM gaps"""

SUPPORTED_SUBGROUP_GAPS = f"""
WITH rates AS (
    SELECT run_id, grouping_name, CASE WHEN sum(label) >= 20 THEN {_RECALL} END AS tpr,
        CASE WHEN sum(1 - label) >= 20 THEN {_FALSE_ALARMS} END AS fpr
    FROM {_SUBGROUP_ROWS} GROUP BY run_id, grouping_name, group_name)
SELECT run_id, grouping_name, count(tpr)::INT AS tpr_groups, count(fpr)::INT AS fpr_groups,
    CASE WHEN tpr_groups > 1 THEN max(tpr) - min(tpr) END AS tpr_gap,
    CASE WHEN fpr_groups > 1 THEN max(fpr) - min(fpr) END AS fpr_gap,
    greatest(tpr_gap, fpr_gap) AS equalized_odds_gap, equalized_odds_gap < 0.15 - 1e-9 AS balanced
FROM rates GROUP BY run_id, grouping_name"""

QUANTILE_BAND_METRICS = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT run_id, label, prediction, unnest({list(NUMERIC_FEATURES)}) AS feature,
            unnest([{", ".join(NUMERIC_FEATURES)}]) AS x
        FROM {_TEST_PREDICTIONS} JOIN feature_records USING (record_id))
    WHERE isfinite(x)),
sorted AS (SELECT run_id, feature, list(x ORDER BY x) AS xs, count(*) - 1 AS n FROM cells GROUP BY ALL),
cuts AS (
    SELECT run_id, feature, list_sort(list_distinct(list_transform(range(5), lambda k:
        xs[k * n // 4 + 1] + (xs[(k * n + 3) // 4 + 1] - xs[k * n // 4 + 1]) * (k * n % 4 / 4)))) AS edges
    FROM sorted),
banded AS (
    SELECT *, greatest(len(list_filter(edges, lambda e: e < x)), 1)::INT AS band
    FROM cells JOIN cuts USING (run_id, feature))
SELECT run_id, feature, band, edges[band] AS lower_edge, coalesce(edges[band + 1], edges[1]) AS upper_edge,
    count(*) AS row_count, avg((label = prediction)::INT) AS accuracy, {_RECALL} AS recall,
    {_FALSE_ALARMS} AS false_positive_rate
FROM banded GROUP BY ALL"""

SEARCH_TRIAL_RANKING = """
WITH fits AS (
    SELECT * FROM search_scores WHERE stage = 'search' AND fold IS NOT NULL AND isfinite(f1_macro)
    QUALIFY score_id = max(score_id) OVER (PARTITION BY run_id, candidate, fold)),
trials AS (
    SELECT run_id, candidate, count(*)::INT AS folds, avg(f1_macro) AS mean_f1_macro,
        stddev_pop(f1_macro) AS std_f1_macro, avg(accuracy) FILTER (isfinite(accuracy)) AS mean_accuracy,
        avg(balanced_accuracy) FILTER (isfinite(balanced_accuracy)) AS mean_balanced_accuracy,
        avg(roc_auc) FILTER (isfinite(roc_auc)) AS mean_roc_auc, max(score_id) AS score_id
    FROM fits GROUP BY run_id, candidate)
SELECT t.* EXCLUDE score_id, params.class_weight, params.l2_regularization, params.learning_rate, params.max_iter,
    params.max_leaf_nodes,
    (SELECT 1 + count(*) FROM trials o
     WHERE o.run_id = t.run_id AND o.mean_f1_macro > t.mean_f1_macro + 1e-9)::INT AS trial_rank
FROM trials t JOIN fits USING (score_id)"""

CANDIDATE_COMPARISON = """
WITH fits AS (
    SELECT * FROM search_scores WHERE stage = 'validation' AND isfinite(f1_macro) AND isfinite(balanced_accuracy)
    QUALIFY score_id = max(score_id) OVER (PARTITION BY run_id, candidate))
SELECT run_id, candidate, accuracy, balanced_accuracy, f1_macro,
    row_number() OVER (PARTITION BY run_id ORDER BY f1_macro DESC, balanced_accuracy DESC, candidate)::INT AS place,
    place = 1 AS selected,
    f1_macro - max(f1_macro) FILTER (candidate = 'dummy_most_frequent') OVER (PARTITION BY run_id) AS f1_gain
FROM fits"""
