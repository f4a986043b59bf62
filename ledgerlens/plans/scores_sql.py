"""DuckDB reference SQL for the queries in `scores`, where they can be expressed in SQL."""

from ledgerlens.plans.common_sql import (
    repeat_template,
    finite_or_null_sql,
    histogram_sql,
)

VALID_SCORE_FILTER = "y_true IN (0, 1) AND prob BETWEEN 0 AND 1"
LOSS_AGGREGATES = """avg(pow(prob - y_true, 2)) AS brier,
            avg(-ln(greatest(if(y_true = 1, prob, 1 - prob), pow(2, -52)))) FILTER (prob IS NOT NULL) AS log_loss"""

_VALID_SCORES_CTE = (
    f"scores AS MATERIALIZED (FROM model_scores WHERE {VALID_SCORE_FILTER})"
)
_CLASSIFICATION_METRIC_EXPRS = """coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
            coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""
_LATEST_SCORES_CTE = """latest AS (
    FROM model_scores WHERE prob BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY modelo, row_id ORDER BY scored_at DESC, score_id DESC) = 1)"""
_METRIC_COLUMNS = (
    "roc_auc",
    "pr_auc",
    "brier",
    "log_loss",
    '"precision"',
    "recall",
    "f1",
)
_KEY_METRIC_COLUMNS = "roc_auc, pr_auc, brier, log_loss, f1"


def confusion_matrix_sql(predicted_positive: str) -> str:
    return f"""
        count(*) FILTER (y_true = 0 AND NOT {predicted_positive}) AS tn, count(*) FILTER (y_true = 0 AND {predicted_positive}) AS fp,
        count(*) FILTER (y_true = 1 AND NOT {predicted_positive}) AS fn, count(*) FILTER (y_true = 1 AND {predicted_positive}) AS tp"""


def _metrics_sql(
    table: str, group_by: str, predicted_positive: str = "prob >= 0.5"
) -> str:
    """Build a per-group metrics subquery. ROC AUC uses the positives' mean rank, and PR AUC their mean precision."""
    return f"""(
        SELECT {group_by}, count(*) AS n, count(*) FILTER (y_true = 1) AS n_positive, avg(y_true) AS prevalencia,
               (avg(mid_rank) FILTER (y_true = 1) - (n_positive + 1) / 2) / nullif(n - n_positive, 0) AS roc_auc,
               avg(precision_here) FILTER (y_true = 1) AS pr_auc, {LOSS_AGGREGATES}, {confusion_matrix_sql(predicted_positive)}, {_CLASSIFICATION_METRIC_EXPRS}
        FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                     avg(y_true) OVER (PARTITION BY {group_by} ORDER BY prob DESC) AS precision_here
              FROM {table} WINDOW rising AS (PARTITION BY {group_by} ORDER BY prob))
        GROUP BY {group_by})"""


_REPORT_CTES = f"""{_VALID_SCORES_CTE},
report AS (
    SELECT modelo, split, n, round_even(prevalencia * 1000, 0) / 1000 AS prevalencia,
           {repeat_template("round_even({c} * 10000, 0) / 10000 AS {c}", _METRIC_COLUMNS)}, tn, fp, fn, tp
    FROM {_metrics_sql("scores", "modelo, split")})"""

SCORE_METRIC_REPORT = f"WITH {_REPORT_CTES} FROM report"

SCORE_METRICS_BY_UNIT = f"""
WITH {_VALID_SCORES_CTE}
SELECT modelo, unidad, n, n_positive, roc_auc, pr_auc, brier, log_loss FROM {_metrics_sql("scores", "modelo, unidad")}"""

SCORE_ROC_CURVES = f"""
WITH {_VALID_SCORES_CTE},
steps AS (
    SELECT modelo, split, prob, count(*) FILTER (y_true = 0) AS neg, count(*) FILTER (y_true = 1) AS pos
    FROM scores GROUP BY ALL),
points AS (
    SELECT modelo, split, prob, sum(neg) OVER falling / sum(neg) OVER whole AS fpr,
           sum(pos) OVER falling / sum(pos) OVER whole AS tpr
    FROM steps
    WINDOW whole AS (PARTITION BY modelo, split), falling AS (PARTITION BY modelo, split ORDER BY prob DESC)
    QUALIFY sum(neg) OVER whole > 0 AND sum(pos) OVER whole > 0
        AND (row_number() OVER falling = 1 OR lead([neg, pos]) OVER falling IS DISTINCT FROM [neg, pos]))
SELECT modelo, split, row_number() OVER (PARTITION BY modelo, split ORDER BY prob DESC) AS point_no,
       prob AS threshold, fpr, tpr
FROM points
UNION ALL SELECT DISTINCT modelo, split, 0, NULL, 0, 0 FROM points"""

SCORE_THRESHOLD_SWEEP = f"""
WITH {_VALID_SCORES_CTE}
SELECT modelo, split, threshold_pct, {confusion_matrix_sql("prob >= threshold_pct / 100")}, {_CLASSIFICATION_METRIC_EXPRS}
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM scores) GROUP BY modelo, split, threshold_pct"""

SCORE_STORED_DECISIONS = f"""
SELECT modelo, split, {confusion_matrix_sql("pred = 1")}, {_CLASSIFICATION_METRIC_EXPRS}
FROM model_scores WHERE y_true IN (0, 1) AND pred IN (0, 1) GROUP BY modelo, split"""

SCORE_CLASS_HISTOGRAMS = f"""
WITH {_VALID_SCORES_CTE}, probs AS (SELECT modelo, y_true, prob AS x FROM scores WHERE split = 'test')
SELECT * EXCLUDE (n_bins) FROM ({histogram_sql("probs", "modelo, y_true", 8)})"""

SCORE_LEADERBOARD = f"""
WITH {_REPORT_CTES}, baseline AS (SELECT split, roc_auc AS their_auc, log_loss AS their_loss FROM baseline_metrics)
SELECT modelo, (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, modelo))::INT AS model_rank, {_KEY_METRIC_COLUMNS},
       coalesce(roc_auc > their_auc, false) AS beats_auc, coalesce(log_loss < their_loss, false) AS beats_log_loss
FROM report LEFT JOIN baseline USING (split) WHERE split = 'test'"""

BEST_MODEL_VS_BASELINE = f"""
WITH {_REPORT_CTES},
winner AS (SELECT modelo FROM report WHERE split = 'test' ORDER BY roc_auc DESC NULLS LAST, modelo LIMIT 1),
own AS (FROM (FROM report JOIN winner USING (modelo)) UNPIVOT INCLUDE NULLS (model_value FOR metric IN ({_KEY_METRIC_COLUMNS}))),
theirs AS (FROM baseline_metrics UNPIVOT (baseline_value FOR metric IN ({_KEY_METRIC_COLUMNS})))
SELECT split, metric, modelo, model_value, baseline_value,
       coalesce(if(metric IN ('brier', 'log_loss'), model_value < baseline_value, model_value > baseline_value), false)
           AS is_better
FROM own LEFT JOIN theirs USING (split, metric)"""

BASELINE_SCORE_REPORT = f"""
WITH decided AS (SELECT *, 'test' AS split FROM baseline_scores WHERE {VALID_SCORE_FILTER} AND pred IN (0, 1))
SELECT 'published' AS origin, * FROM baseline_metrics
UNION ALL BY NAME
SELECT 'recomputed' AS origin, * EXCLUDE (n_positive) FROM {_metrics_sql("decided", "split", "pred = 1")}"""

PAIRED_BASELINE_COMPARISON = f"""
WITH {_LATEST_SCORES_CTE},
pairs AS (
    SELECT modelo, b.y_true, latest.prob AS model_prob, b.prob AS baseline_prob,
           (model_prob >= 0.5) = (b.y_true = 1) AS model_right,
           (baseline_prob >= 0.5) = (b.y_true = 1) AS baseline_right
    FROM latest JOIN (FROM baseline_scores WHERE {VALID_SCORE_FILTER}) b USING (row_id)),
decisions AS (
    SELECT modelo, count(*) FILTER (model_right AND NOT baseline_right) AS n_only_model_right,
           count(*) FILTER (baseline_right AND NOT model_right) AS n_only_baseline_right
    FROM pairs GROUP BY modelo)
SELECT modelo, m.n, m.roc_auc AS model_auc, b.roc_auc AS baseline_auc, m.brier AS model_brier,
       b.brier AS baseline_brier, n_only_model_right, n_only_baseline_right
FROM {_metrics_sql("(SELECT *, model_prob AS prob FROM pairs)", "modelo")} m
JOIN {_metrics_sql("(SELECT *, baseline_prob AS prob FROM pairs)", "modelo")} b USING (modelo)
JOIN decisions USING (modelo)"""

SOFT_VOTE_STORED_SCORES = f"""
WITH {_LATEST_SCORES_CTE},
wide AS (
    SELECT row_id, {repeat_template("max(prob) FILTER (modelo = '{c}') AS prob_{c}", ["logistic", "forest", "boosting"])}
    FROM latest GROUP BY row_id)
SELECT *, (prob_logistic + 2 * prob_forest + 2 * prob_boosting) / 5 AS prob, (prob >= 0.5)::INT AS pred
FROM wide WHERE prob IS NOT NULL"""

SCORES_WITH_UNITS = f"""
SELECT row_id, b.anio, b.unidad, {repeat_template(finite_or_null_sql("{c}") + " AS {c}", ["liquidez", "cfo", "endeudamiento"])}, y_true,
       if(b.prob BETWEEN 0 AND 1, round_even(b.prob * 10000, 0) / 10000, NULL) AS prob,
       if(b.prob BETWEEN 0 AND 1, (b.prob >= 0.5)::INT, NULL) AS pred, b.pred AS stored_pred
FROM unit_years JOIN baseline_scores b USING (row_id)"""
