"""K-nearest-neighbour (KNN) queries on the unit-year panel: imputation, similarity search and classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.functions.numeric import apply_threshold
from ledgerlens.models.voting import nearest_labelled, neighbour_vote
from ledgerlens.operators.imputation import KnnImputer, imputation_audit
from ledgerlens.plans.panel import (
    IS_TRAIN,
    RiskPreparation,
    get_measure_columns,
    prepare_feature_vectors,
    read_panel,
    filter_training_years,
)

# An imputed value is exact only if all five donors are correct, so imputation needs a tighter tolerance than search.
IMPUTATION_SLACK = 0.5
SIMILARITY_SLACK = 0.8


def audit_imputation(panel: DataFrame) -> DataFrame:
    """Fit and apply the KNN imputer on the panel, and compare statistics before and after imputation."""
    return imputation_audit(
        panel,
        _fit_imputer(panel).transform(panel, ["row_id"]),
        get_measure_columns(panel),
    )


def knn_impute(spark: SparkSession, source: str) -> DataFrame:
    """Impute each missing value with the mean of the five nearest rows that have a value in that column."""
    panel = read_panel(spark, source)
    return _fit_imputer(panel).transform(panel, ["row_id"])


def knn_impute_donors(spark: SparkSession, source: str) -> DataFrame:
    """Return the five donor rows used for each imputed value, for traceability."""
    panel = read_panel(spark, source)
    return _fit_imputer(panel).donors(panel, ["row_id"])


def knn_impute_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report imputed and still-missing counts, and the mean before and after, for each measure with missing values."""
    return audit_imputation(read_panel(spark, source))


def knn_impute_train_only(spark: SparkSession, source: str) -> DataFrame:
    """Impute from training years only to avoid leakage, scaling distances so monetary columns do not dominate."""
    panel = read_panel(spark, source)
    return KnnImputer.fit(
        filter_training_years(panel), "row_id", get_measure_columns(panel), scaled=True
    ).fills(panel, ["row_id"])


def approx_knn_impute(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing values using approximate nearest neighbour search, which prunes most distant index cells."""
    panel = read_panel(spark, source)
    return (
        _fit_imputer(panel).fills(panel, ["row_id"], IMPUTATION_SLACK).drop("n_donors")
    )


def nearest_train_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest labelled training rows for each unit-year using exact search."""
    preprocessor, vectors_df = prepare_feature_vectors(read_panel(spark, source))
    return _explode_ranked_neighbours(
        _find_train_neighbours(
            vectors_df.select("row_id", "point"), vectors_df, preprocessor
        )
    )


def approx_train_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find five approximate nearest training rows for each validation and test row, trading some recall for speed."""
    preprocessor, vectors_df = prepare_feature_vectors(read_panel(spark, source))
    holdout_df = vectors_df.filter(f"NOT {IS_TRAIN}").select("row_id", "point")
    return _explode_ranked_neighbours(
        _find_train_neighbours(holdout_df, vectors_df, preprocessor, SIMILARITY_SLACK)
    ).drop("neighbour_label")


def knn_vote_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each unit-year's uncalibrated stress score by distance-weighted vote of its five nearest training rows."""
    preprocessor, vectors_df = prepare_feature_vectors(read_panel(spark, source))
    scored_df = _find_train_neighbours(vectors_df, vectors_df, preprocessor).withColumn(
        "prob", neighbour_vote(col("neighbours"))
    )
    return scored_df.select(
        "row_id", "split", "label", "prob", apply_threshold("prob").alias("pred")
    )


def _fit_imputer(panel: DataFrame) -> KnnImputer:
    return KnnImputer.fit(panel, "row_id", get_measure_columns(panel))


def _find_train_neighbours(
    query_df: DataFrame,
    vectors_df: DataFrame,
    preprocessor: RiskPreparation,
    slack: float = 0.0,
) -> DataFrame:
    labelled_train_df = vectors_df.filter(f"{IS_TRAIN} AND label IS NOT NULL")
    return nearest_labelled(
        query_df,
        labelled_train_df,
        "row_id",
        "label",
        len(preprocessor.features),
        slack,
    )


def _explode_ranked_neighbours(neighbours_df: DataFrame) -> DataFrame:
    return neighbours_df.selectExpr(
        "row_id", "posexplode(neighbours) AS (position, neighbour)"
    ).selectExpr(
        "row_id",
        "position + 1 AS neighbour_rank",
        "neighbour.id AS neighbour_id",
        "int(neighbour.value) AS neighbour_label",
        "neighbour.distance",
    )
