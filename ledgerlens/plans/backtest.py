"""Expanding-window backtest of the logistic model: evaluate each year after training on all prior years."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, nvl, transform, when

from ledgerlens.functions.finance import risk_feature_columns
from ledgerlens.functions.numeric import double, finite
from ledgerlens.models.logistic import Logistic
from ledgerlens.models.training import TrainingRows, sigmoid
from ledgerlens.operators.columns import non_finite_to_null
from ledgerlens.operators.joins import join_lookup
from ledgerlens.operators.metrics import evaluate
from ledgerlens.operators.neighbours import as_point
from ledgerlens.operators.quantiles import QUARTILES, quantiles_before
from ledgerlens.plans.panel import get_feature_columns, read_panel
from ledgerlens.workspace import create_local_df


def yearly_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Compute ROC AUC, Brier score and log loss for each year whose prior years contain both classes.

    The panel is not imputed, and every year has its own scaler and model, so there is no leakage from later
    years. All scalers are fitted in shared passes over the panel, as are all models.
    """
    panel_df = non_finite_to_null(read_panel(spark, source))
    features_df = panel_df.withColumns(risk_feature_columns(panel_df.columns))
    points_df = features_df.withColumn(
        "point", as_point(get_feature_columns(features_df))
    )
    training = TrainingRows.of(points_df, "row_id", "label", part=col("anio"))
    train_windows = {
        year: [prior_year for prior_year in training.parts if prior_year < year]
        for year in training.parts
        if {label for prior_year, label in training.sizes if prior_year < year}
        == {0, 1}
    }
    scalers = _fit_scalers_by_year(training, list(train_windows))
    models = Logistic().fit(
        training,
        list(train_windows.values()),
        [partial(_scale, *scalers[year]) for year in train_windows],
    )

    scaler_rows = [
        (year, sum(training.class_sizes(train_years).values()), *scalers[year].tolist())
        for year, train_years in train_windows.items()
    ]
    scalers_df = create_local_df(
        spark,
        scaler_rows,
        "part int, n_train bigint, centres array<double>, scales array<double>",
    )
    scaled_point = transform(
        "point",
        lambda x, i: nvl(finite((x - get("centres", i)) / get("scales", i)), lit(0)),
    )
    test_df = join_lookup(training.rows, scalers_df, ["part"]).withColumn(
        "point", scaled_point
    )
    margins = (
        when(col("part") == year, model.margin())
        for year, model in zip(train_windows, models)
    )
    margin = coalesce(*margins, double(None))
    scored_df = test_df.withColumns(
        {"anio": col("part"), "y_true": col("label"), "prob": sigmoid(margin)}
    )
    metrics_df = evaluate(scored_df, ["anio", "n_train"])
    return metrics_df.selectExpr(
        "anio", "n_train", "n AS n_test", "roc_auc", "brier", "log_loss"
    )


def _fit_scalers_by_year(
    training: TrainingRows, years: list[int]
) -> dict[int, np.ndarray]:
    """Map each year to a two-row array of feature medians and interquartile ranges over all prior years."""
    long_df = training.rows.selectExpr("part", "posexplode(point) AS (feature, value)")
    scalers = {
        year: np.array([[np.nan], [1.0]]).repeat(training.width, axis=1)
        for year in years
    }
    for row in quantiles_before(
        long_df, ["feature"], "part", years, QUARTILES
    ).collect():
        scalers[row.cutoff][:, row.feature] = row.median, (row.q3 - row.q1) or 1.0
    return scalers


def _scale(centres: np.ndarray, scales: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.nan_to_num((points - centres) / scales, posinf=0.0, neginf=0.0)
