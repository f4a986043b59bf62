"""Summary statistics and feature encoding for the passenger records. Rows are not deduplicated.

"Trimmed" passengers are those whose fare is no higher than Q3 + 1.5 * IQR of all fares.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ledgerlens.operators.columns import (
    drop_columns,
    non_finite_to_null,
    add_log_features,
    numeric_columns,
    select_columns,
    unpivot_numeric,
)
from ledgerlens.operators.correlation import correlation_matrix, indicator_correlations
from ledgerlens.operators.distributions import (
    auto_bins,
    auto_histogram,
    box_fences,
    box_outliers,
    box_summary,
    kernel_density,
    scatter_points,
)
from ledgerlens.operators.encoding import BinaryEncoder, LabelEncoder, OneHotEncoder
from ledgerlens.operators.fences import quartile_fences, trim_upper_fence
from ledgerlens.operators.imputation import impute_median
from ledgerlens.operators.joins import join_lookup
from ledgerlens.operators.key_figures import compute_summary_statistics
from ledgerlens.operators.scaling import Scaler
from ledgerlens.sources.csv_files import read_csv, write_csv
from ledgerlens.sources.files import write_json
from ledgerlens.sources.schemas import PASSENGER_RECORDS
from ledgerlens.sources.tables import write_and_reload_all, read_table, write_table
from ledgerlens.workspace import (
    checkpoint,
    resolve_output_folder,
    run_concurrently,
    ensure_parallelism,
)

log = logging.getLogger(__name__)

# Identifiers, free text, and columns that are exported in encoded or scaled form instead.
EXPORT_EXCLUDED_COLUMNS = (
    "passenger_id",
    "full_name",
    "ticket",
    "cabin",
    "sex",
    "age",
    "fare",
)
_GROUP_COLUMNS = ["variable"]


@dataclass(frozen=True)
class EncodedPassengers:
    """Trimmed passengers with sex label-encoded and age and fare scaled, plus the class and port encoders."""

    rows: DataFrame
    classes: BinaryEncoder
    ports: OneHotEncoder

    @classmethod
    def of(cls, trimmed_df: DataFrame) -> "EncodedPassengers":
        """Fit every encoder and scaler on the trimmed rows and apply them."""

        def scale_ages() -> DataFrame:
            imputed_df = impute_median(
                trimmed_df.withColumn("age_scaled", col("age")), ["age_scaled"]
            ).drop("n_filled")
            return Scaler.standard(imputed_df, ["age_scaled"]).transform(imputed_df)

        age_scaled_df, fare_scaler, sex_encoder, class_encoder, port_encoder = (
            run_concurrently(
                trimmed_df.sparkSession,
                scale_ages,
                lambda: Scaler.minmax(trimmed_df, ["fare"]),
                lambda: LabelEncoder.fit(trimmed_df, "sex"),
                lambda: BinaryEncoder.fit(trimmed_df, "pclass", order="passenger_id"),
                lambda: OneHotEncoder.fit(trimmed_df, "embarked", prefix="port"),
            )
        )
        numeric_exprs = {
            "sex_encoded": col("sex_encoded").cast("int"),
            "fare_scaled": fare_scaler.scaled("fare"),
        }
        encoded_df = sex_encoder.transform(age_scaled_df, "sex_encoded").withColumns(
            numeric_exprs
        )
        return cls(
            add_log_features(encoded_df, ["fare"], into="{}_log"),
            class_encoder,
            port_encoder,
        )

    def export(self) -> DataFrame:
        """Add a column per class bit and per port, and drop `EXPORT_EXCLUDED_COLUMNS`. Other columns pass through."""
        return drop_columns(
            self.ports.transform(self.classes.transform(self.rows)),
            EXPORT_EXCLUDED_COLUMNS,
        )

    def packed(self) -> DataFrame:
        """Return the encoded rows with a fixed schema, packing the class bits and port flags into digit strings."""
        return self.classes.with_codes(self.rows, "pclass_code").select(
            "passenger_id",
            "survived",
            self.classes.bit_text("pclass_code").alias("pclass_bits"),
            "sib_sp",
            "parch",
            "sex_encoded",
            self.ports.flag_text().alias("port_flags"),
            "age_scaled",
            "fare_scaled",
            "fare_log",
        )

    def correlations(self) -> DataFrame:
        """Return the full correlation matrix of numeric columns, class bits and port flags, before any is dropped."""
        encoded_df = self.classes.transform(self.rows)
        numeric_names = numeric_columns(encoded_df, exclude=[self.ports.name])
        projected_df = checkpoint(
            ensure_parallelism(
                select_columns(encoded_df, [*numeric_names, self.ports.name])
            )
        )
        port_correlations = indicator_correlations(
            projected_df, numeric_names, self.ports.position(), self.ports.labels
        )
        return correlation_matrix(projected_df, numeric_names).unionByName(
            port_correlations
        )


def read_passengers(
    spark: SparkSession, source: str, *required_columns: str
) -> DataFrame:
    """Read all columns of the passenger records, normalising missing and non-finite values to null."""
    return non_finite_to_null(
        read_table(spark, source, PASSENGER_RECORDS, required_columns)
    )


def read_trimmed_passengers(
    spark: SparkSession, source: str, *required_columns: str
) -> DataFrame:
    """Read the passengers whose fare is non-null and within the upper IQR fence."""
    return trim_upper_fence(
        read_passengers(spark, source, "fare", *required_columns), "fare"
    )


def passenger_encoding_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Trim fare outliers, encode categorical columns, scale numeric columns, and export an all-numeric CSV."""
    folder = resolve_output_folder(spark, output, "passenger_encoding")
    passengers = read_passengers(spark, source, *PASSENGER_RECORDS.columns)
    is_within_fence = quartile_fences(passengers, ["fare"]).under("fare")
    counts_df = passengers.agg(count("*"), count_if(is_within_fence))
    encoded, (input_count, retained_count) = run_concurrently(
        spark,
        lambda: EncodedPassengers.of(passengers.filter(is_within_fence)),
        counts_df.first,
    )
    write_csv(encoded.export(), f"{folder}/passengers_encoded.csv")
    write_json(
        spark,
        f"{folder}/report.json",
        {"input_rows": input_count, "removed_rows": input_count - retained_count},
    )
    log.info(
        "Removed %d of %d passengers; the encoded table is in %s",
        input_count - retained_count,
        input_count,
        folder,
    )
    return encoded.packed()


def passenger_report_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the passenger summary statistics and distribution tables, and return the summary statistics."""
    passengers = read_passengers(spark, source, *PASSENGER_RECORDS.columns)
    fences = box_fences(_unpivot_age_and_fare(passengers), _GROUP_COLUMNS)
    fare_fence = fences.filter("variable = 'fare'").first()
    trimmed_df = passengers.filter(
        col("fare") <= (fare_fence and fare_fence.fence_high)
    )
    fares = unpivot_numeric(passengers, ["fare"], ["passenger_id"])
    bins = auto_bins(_unpivot_age_and_fare(trimmed_df), _GROUP_COLUMNS)
    table_builders = {
        "figures": lambda: compute_summary_statistics(
            passengers, "age", "fare", fences
        ),
        "fare_box": lambda: _fare_box_stats(fares, fences),
        "fare_outliers": lambda: _fare_outliers(fares, fences),
        "histograms": lambda: auto_histogram(
            _unpivot_age_and_fare(trimmed_df), _GROUP_COLUMNS, bins
        ),
        "density_curves": lambda: _density_curves(trimmed_df, bins),
        "scatter_points": lambda: _scatter_points(trimmed_df),
        "encoded_correlations": lambda: EncodedPassengers.of(trimmed_df).correlations(),
    }
    return write_and_reload_all(
        spark, resolve_output_folder(spark, output, "passenger_report"), table_builders
    )["figures"]


def passenger_fare_box(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return box plot statistics for all fares, and write the outliers beyond the whiskers."""
    fares = unpivot_numeric(
        read_passengers(spark, source, "passenger_id", "fare"),
        ["fare"],
        ["passenger_id"],
    )
    fences = box_fences(fares, _GROUP_COLUMNS)
    write_table(
        _fare_outliers(fares, fences),
        f"{resolve_output_folder(spark, output, 'passenger_fare_box')}/fare_outliers",
    )
    return _fare_box_stats(fares, fences)


def passenger_auto_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Return age and fare histograms for the trimmed passengers, with bin counts chosen from the data."""
    return auto_histogram(
        _unpivot_age_and_fare(read_trimmed_passengers(spark, source, "age")),
        _GROUP_COLUMNS,
    )


def passenger_density_curves(spark: SparkSession, source: str) -> DataFrame:
    """Return age and fare density curves for the trimmed passengers, also scaled to overlay their histograms."""
    trimmed_df = read_trimmed_passengers(spark, source, "age")
    return _density_curves(
        trimmed_df, auto_bins(_unpivot_age_and_fare(trimmed_df), _GROUP_COLUMNS)
    )


def passenger_scatter_points(spark: SparkSession, source: str) -> DataFrame:
    """Return age, fare and survival for each trimmed passenger where all three are non-null."""
    return _scatter_points(read_trimmed_passengers(spark, source))


def passenger_encoded_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Return the full correlation matrix of the encoded table. The set of variables depends on the data."""
    return EncodedPassengers.of(
        read_trimmed_passengers(spark, source, *PASSENGER_RECORDS.columns)
    ).correlations()


def ticket_label_codes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Label-encode the ticket column, whose cardinality grows with the table, and save the fitted encoder."""
    tickets = read_passengers(spark, source, "passenger_id", "ticket").select(
        "passenger_id", "ticket"
    )
    encoder = LabelEncoder.fit(tickets, "ticket")
    encoder.save(f"{resolve_output_folder(spark, output, 'ticket_label_codes')}/codes")
    return encoder.transform(tickets, "ticket_code")


def csv_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the passenger records to CSV and read them back. Only the representation of missing values changes."""
    path = f"{resolve_output_folder(spark, output, 'passenger_export')}/{PASSENGER_RECORDS.name}.csv"
    passengers = read_table(spark, source, PASSENGER_RECORDS)
    write_csv(passengers, path)
    return read_csv(spark, path, dict(passengers.dtypes))


def _unpivot_age_and_fare(passengers: DataFrame) -> DataFrame:
    return unpivot_numeric(passengers, ["age", "fare"])


def _fare_box_stats(fares: DataFrame, fences: DataFrame) -> DataFrame:
    """Return exactly one row of box plot statistics, even when there are no fares."""
    stats_df = box_summary(fares, _GROUP_COLUMNS, fences).drop("variable")
    return stats_df.agg(*(F.max(name).alias(name) for name in stats_df.columns)).fillna(
        0, ["n", "n_outliers"]
    )


def _fare_outliers(fares: DataFrame, fences: DataFrame) -> DataFrame:
    return box_outliers(fares, _GROUP_COLUMNS, fences).selectExpr(
        "passenger_id", "value AS fare"
    )


def _density_curves(trimmed_df: DataFrame, bins: DataFrame) -> DataFrame:
    curves = join_lookup(
        kernel_density(_unpivot_age_and_fare(trimmed_df), _GROUP_COLUMNS, cut=0),
        bins,
        _GROUP_COLUMNS,
    )
    scaled_count_expr = (
        "density * n * ((last_edge - first_edge) / n_bins) AS scaled_count"
    )
    return curves.selectExpr("variable", "point_no", "x", "density", scaled_count_expr)


def _scatter_points(trimmed_df: DataFrame) -> DataFrame:
    return scatter_points(trimmed_df, "passenger_id", "age", "fare", "survived")
