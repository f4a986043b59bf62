"""Column expressions for financial ratios and stress signals."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, try_divide, when

from ledgerlens.functions.numeric import count_true, finite, safe_ratio

# Added to every leverage ratio's denominator so that a zero amount yields a very large ratio instead of null.
EPSILON = 1e-9

# Maps each leverage ratio to its (numerator, denominator).
RATIO_TERMS = {
    "deuda_activos": ("total_pasivos", "total_activos"),
    "deuda_patrimonio": ("total_pasivos", "abs(total_patrimonio)"),
    "multiplicador_cap": ("total_activos", "abs(total_patrimonio)"),
    "cobertura_ingresos": ("ingresos_operacionales", "total_pasivos"),
    "margen_neto": ("ganancia_perdida", "abs(ingresos_operacionales)"),
    "roa": ("ganancia_perdida", "total_activos"),
    "roe": ("ganancia_perdida", "abs(total_patrimonio)"),
}
RATIOS = tuple(RATIO_TERMS)


def leverage_ratio_columns(epsilon: float = EPSILON) -> dict[str, Column]:
    """Return expressions for the seven leverage and profitability ratios of a cleaned filing."""
    return {
        name: safe_ratio(numerator, F.expr(denominator) + epsilon)
        for name, (numerator, denominator) in RATIO_TERMS.items()
    }


def debt_to_assets() -> Column:
    """Return liabilities divided by assets, without epsilon. The result is null unless assets are positive."""
    return when(col("total_activos") > 0, try_divide("total_pasivos", "total_activos"))


def stress_signal_count() -> Column:
    """Count a unit's stress signals: negative cash flow and liquidity below 1."""
    return count_true(col("cfo") < 0, col("liquidez") < 1)


def risk_feature_columns(available_columns: Collection[str]) -> dict[str, Column]:
    """Return the risk features that can be derived from `available_columns`. Missing values must already be null."""
    # Payroll only indicates size alongside revenue, so both log features require the revenue column.
    features = {
        "cfo_ratio": (
            ["cfo", "ingresos_totales"],
            safe_ratio("cfo", "ingresos_totales"),
        ),
        "liquidez_x_dias": (
            ["liquidez", "dias_efectivo"],
            finite(F.expr("liquidez * dias_efectivo")),
        ),
        "tension_signal": (["cfo", "liquidez"], stress_signal_count()),
        "diversificacion": (["hhi_fuentes"], F.expr("1 - hhi_fuentes")),
        "participacion_propia": (
            ["participacion_servicios", "participacion_matriculas"],
            finite(F.expr("participacion_servicios + participacion_matriculas")),
        ),
        "log_ingresos": (["ingresos_totales"], log1p("ingresos_totales")),
        "log_gastos_personal": (
            ["ingresos_totales", "gastos_personal"],
            log1p("gastos_personal"),
        ),
    }
    return {
        name: expr
        for name, (required, expr) in features.items()
        if set(required) <= set(available_columns)
    }
