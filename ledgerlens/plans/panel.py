"""Feature preparation for modelling financial stress on the panel of organisational units and years.

The latest year is the test split, the year before it validation, and all earlier years training. Rows are not
deduplicated, and labels never influence a feature. Every numeric column except the id, year, label and
unused share is a measure, and the models use whichever `FEATURES` can be derived from the available measures.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit

from ledgerlens.errors import MissingColumnsError
from ledgerlens.functions.finance import risk_feature_columns
from ledgerlens.functions.numeric import binary_label, count_true, finite, is_binary
from ledgerlens.models.training import assemble_features
from ledgerlens.operators.columns import (
    drop_columns,
    non_finite_to_null,
    numeric_columns,
    select_columns,
    unpivot_numeric,
)
from ledgerlens.operators.imputation import KnnImputer
from ledgerlens.operators.scaling import Scaler
from ledgerlens.operators.splits import (
    class_sizes,
    prevalence,
    stratified_fold,
    temporal_split,
    class_weight_column,
)
from ledgerlens.sources.files import replace_folder
from ledgerlens.sources.schemas import (
    CASE_MEASURES,
    MEASURES,
    RISK_CASES,
    UNIT_YEARS,
    UNUSED_SHARE_COLUMN,
)
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import (
    brief_checkpoints,
    checkpoint_and_free_shuffles,
    resolve_output_folder,
    choose_partition_count,
    run_concurrently,
)

# Model input columns, in order. Revenue and payroll are used only through their ratios and logarithms.
FEATURES = (
    "liquidez",
    "dias_efectivo",
    "cfo",
    "hhi_fuentes",
    "endeudamiento",
    "tendencia_ingresos",
    "gp_ratio",
    "participacion_regalias",
    "participacion_servicios",
    "participacion_matriculas",
    "cfo_ratio",
    "liquidez_x_dias",
    "tension_signal",
    "diversificacion",
    "participacion_propia",
    "log_ingresos",
    "log_gastos_personal",
)
CASE_FEATURES = (*CASE_MEASURES, "tension_signal", "diversificacion")
IS_TRAIN = "split = 'train'"

_ID_COLUMNS = ("row_id", "anio", "unidad")
_ROWS_PER_PARTITION_BOUNDS = (5_000, 1_000_000)


@dataclass(frozen=True)
class RiskPreparation:
    """The fitted KNN imputer and robust scaler that transform a unit-year's measures into model features."""

    imputer: KnnImputer
    scaler: Scaler

    @classmethod
    def fit_transform(
        cls, panel: DataFrame, leak_free: bool = False
    ) -> tuple["RiskPreparation", DataFrame]:
        """Return the fitted preparation and the transformed panel, with `split` and `gaps_left` columns added.

        The scaler is fitted on the training years only. The imputer uses donors from all years, unless
        `leak_free` restricts it to the training years.
        """
        spark = panel.sparkSession
        measures = get_measure_columns(panel)

        def fit_imputer() -> KnnImputer:
            return KnnImputer.fit(
                filter_training_years(panel) if leak_free else panel, "row_id", measures
            )

        imputer, split_df, row_count = run_concurrently(
            spark, fit_imputer, lambda: temporal_split(panel, "anio"), panel.count
        )
        # Scoring costs far more per row than reading, so even a small panel is partitioned across the cores.
        num_partitions = choose_partition_count(
            spark, row_count, *_ROWS_PER_PARTITION_BOUNDS
        )
        with brief_checkpoints(spark) as retain_checkpoint:
            imputed_df = imputer.transform(
                split_df.withColumn("label", binary_label("label")),
                ["row_id"],
                num_partitions,
            )
            with_missing_count_df = imputed_df.withColumn(
                "gaps_left", count_true(*(isnull(finite(name)) for name in measures))
            )
            unscaled_df = retain_checkpoint(
                checkpoint_and_free_shuffles(
                    _derive_features(with_missing_count_df, measures).coalesce(
                        num_partitions
                    )
                )
            )
        with brief_checkpoints(spark):
            preparation = cls(
                imputer,
                Scaler.robust(
                    unscaled_df.filter(IS_TRAIN), get_feature_columns(unscaled_df)
                ),
            )
        return preparation, preparation._scale(unscaled_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskPreparation":
        return cls(
            KnnImputer.load(spark, f"{path}/imputer"),
            Scaler.load(spark, f"{path}/scaler.json"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.imputer.save(f"{path}/imputer")
        self.scaler.save(spark, f"{path}/scaler.json")

    @property
    def features(self) -> list[str]:
        return list(self.scaler.centres)

    def transform(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace the measures with `n_filled` and the finite `features`. Rows are transformed independently.

        A fitted measure that is missing from the input schema is treated as null in every row.
        """
        measures = self.imputer.names
        missing_columns = {
            name: lit(None).cast("double")
            for name in measures
            if name not in df.columns
        }
        aligned_df = df.withColumns(missing_columns).drop(
            *(name for name in MEASURES if name not in measures)
        )
        return self._scale(
            _derive_features(self.imputer.transform(aligned_df, keys), measures)
        )

    def _scale(self, unscaled_df: DataFrame) -> DataFrame:
        def scale_feature(name: str) -> Column:
            # A feature that is still missing defaults to the training median, which is 0 after scaling.
            return coalesce(finite(self.scaler.scaled(name, F.expr(name))), lit(0.0))

        return unscaled_df.withColumns(
            {name: scale_feature(name) for name in self.features}
        )


def _derive_features(imputed_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    derived_df = imputed_df.withColumns(risk_feature_columns(measures))
    return select_columns(
        derived_df,
        [
            *(name for name in imputed_df.columns if name not in measures),
            *get_feature_columns(derived_df),
        ],
    )


def get_measure_columns(panel: DataFrame) -> list[str]:
    """Return the panel's measure columns: those in `MEASURES` first and in that order, then any others."""
    numeric_names = numeric_columns(
        panel, exclude=[*_ID_COLUMNS, "label", UNUSED_SHARE_COLUMN]
    )
    return [name for name in MEASURES if name in numeric_names] + [
        name for name in numeric_names if name not in MEASURES
    ]


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the `FEATURES` present in `df`. Raises `MissingColumnsError` if there are none."""
    if features := [name for name in FEATURES if name in df.columns]:
        return features
    raise MissingColumnsError(
        f"The panel's measures give no feature; the usual ones are {', '.join(MEASURES)}"
    )


def read_panel(spark: SparkSession, source: str) -> DataFrame:
    """Read each unit-year's id, year, unit, measures and label. Missing values may still be NaN or infinite."""
    panel = read_table(spark, source, UNIT_YEARS, [*_ID_COLUMNS, "label"])
    return select_columns(panel, [*_ID_COLUMNS, *get_measure_columns(panel), "label"])


def read_cases(spark: SparkSession, source: str) -> DataFrame:
    """Read the risk cases table with all available measures except the unused share column."""
    return drop_columns(
        read_table(spark, source, RISK_CASES, ["case_id", "label"]),
        [UNUSED_SHARE_COLUMN],
        strict=False,
    )


def filter_training_years(panel: DataFrame) -> DataFrame:
    """Return the rows outside the two latest years, including unlabelled ones."""
    return temporal_split(panel, "anio").filter(IS_TRAIN)


def prepare_feature_vectors(panel: DataFrame) -> tuple[RiskPreparation, DataFrame]:
    """Return the fitted preparation and each unit-year's `row_id`, `split`, `label` and `point` feature vector."""
    preparation, features_df = RiskPreparation.fit_transform(panel)
    return preparation, assemble_features(features_df, preparation.features).select(
        "row_id", "split", "label", "point"
    )


def prepare_cases(cases: DataFrame) -> DataFrame:
    """Derive the case features that the input columns support and robust-scale them over the whole table."""
    derived_df = non_finite_to_null(cases).withColumns(
        risk_feature_columns(cases.columns)
    )
    features_df = select_columns(
        derived_df, ["case_id", "label", *CASE_FEATURES], if_present=True
    )
    return Scaler.robust(
        features_df, [name for name in CASE_FEATURES if name in features_df.columns]
    ).transform(features_df)


def summarise_splits(df: DataFrame) -> DataFrame:
    """Return the year range, row count and stress prevalence of each split."""
    return prevalence(
        df,
        "label",
        ["split"],
        F.min("anio").alias("first_year"),
        F.max("anio").alias("last_year"),
    )


def risk_feature_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the 17 imputed, derived and scaled features per unit-year, and save the fitted preparation."""
    preparation, features_df = RiskPreparation.fit_transform(read_panel(spark, source))
    preparation.save(
        spark,
        f"{resolve_output_folder(spark, output, 'risk_feature_matrix')}/preparation",
    )
    return features_df.select(
        "row_id", "anio", "unidad", "split", "label", *preparation.features
    )


def risk_cases_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the eight robust-scaled features of the risk cases table. Missing values stay null."""
    return prepare_cases(read_cases(spark, source))


def risk_derived_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive the engineered features from the unimputed measures, skipping any whose input columns are missing."""
    panel = non_finite_to_null(read_table(spark, source, UNIT_YEARS, ["row_id"]))
    return panel.select(
        "row_id",
        *(
            expr.alias(name)
            for name, expr in risk_feature_columns(panel.columns).items()
        ),
    )


def scalers_fit_on_train(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and save standard, min-max and robust scalers on the training years, and apply them to every value."""
    panel = read_panel(spark, source)
    train_df = filter_training_years(panel)
    measures = get_measure_columns(panel)
    fit_fns = {
        "standard": Scaler.standard,
        "minmax": Scaler.minmax,
        "robust": Scaler.robust,
    }
    scalers = dict(
        zip(
            fit_fns,
            run_concurrently(
                spark, *(partial(fit, train_df, measures) for fit in fit_fns.values())
            ),
        )
    )
    folder = resolve_output_folder(spark, output, "panel_scalers")
    for kind, scaler in scalers.items():
        scaler.save(spark, f"{folder}/{kind}_scaler.json")
    long_df = unpivot_numeric(panel, measures, ["row_id"], name="measure")
    scaled_columns = (
        scaler.scaled_long("measure").alias(f"{kind}_scaled")
        for kind, scaler in scalers.items()
    )
    return long_df.select("row_id", "measure", *scaled_columns)


def split_prevalence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the panel partitioned by temporal split, and return each split's years, size and stress prevalence."""
    panel = temporal_split(
        read_table(spark, source, UNIT_YEARS, ["anio", "label"]), "anio"
    )
    path = f"{resolve_output_folder(spark, output, 'panel_splits')}/unit_years"
    replace_folder(spark, path, panel.write.partitionBy("split").parquet)
    return summarise_splits(panel)


def stratified_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign each labelled training row one of three unshuffled stratified folds and a balanced class weight."""
    train_df = filter_training_years(read_panel(spark, source)).filter(
        is_binary("label")
    )
    sizes = class_sizes(train_df, "label", "row_id")
    fold = stratified_fold(train_df, "label", "row_id", sizes)
    return train_df.select(
        "row_id",
        "label",
        fold.alias("fold"),
        class_weight_column("label", sizes).alias("weight"),
    )
