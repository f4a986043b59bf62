"""Input table schemas and the header names of their columns in source CSV files."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """An input table definition. `key` defines the row order and is generated in file order if CSV input lacks it."""

    name: str
    key: str | None
    columns: dict[str, str]
    headers: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


AMOUNT_COLUMNS = (
    "ingresos_operacionales",
    "ganancia_perdida",
    "total_activos",
    "total_pasivos",
    "total_patrimonio",
)

# Header names in the registry's exports of company filings.
FILING_HEADERS = {
    "nit": "NIT",
    "razon_social": "RAZÓN SOCIAL",
    "supervisor": "SUPERVISOR",
    "region": "REGIÓN",
    "departamento_domicilio": "DEPARTAMENTO DOMICILIO",
    "ciudad_domicilio": "CIUDAD DOMICILIO",
    "ciiu": "CIIU",
    "macrosector": "MACROSECTOR",
    "ingresos_operacionales": "INGRESOS OPERACIONALES",
    "ganancia_perdida": "GANANCIA (PÉRDIDA)",
    "total_activos": "TOTAL ACTIVOS",
    "total_pasivos": "TOTAL PASIVOS",
    "total_patrimonio": "TOTAL PATRIMONIO",
    "anio_corte": "Año de Corte",
}

COMPANY_FILINGS = TableSpec(
    "company_filings",
    "filing_id",
    {
        "filing_id": "bigint",
        **dict.fromkeys(FILING_HEADERS, "string"),
        "filed_at": "timestamp_ntz",
    },
    FILING_HEADERS,
)

PASSENGER_RECORDS = TableSpec(
    "passenger_records",
    "passenger_id",
    {
        "passenger_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "full_name": "string",
        "sex": "string",
        "age": "double",
        "sib_sp": "int",
        "parch": "int",
        "ticket": "string",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
    },
    # Header names in the source passenger CSV files.
    {
        "passenger_id": "PassengerId",
        "survived": "Survived",
        "pclass": "Pclass",
        "full_name": "Name",
        "sex": "Sex",
        "age": "Age",
        "sib_sp": "SibSp",
        "parch": "Parch",
        "ticket": "Ticket",
        "fare": "Fare",
        "cabin": "Cabin",
        "embarked": "Embarked",
    },
)

# A funding share column that inputs may include but that no job uses.
UNUSED_SHARE_COLUMN = "participacion_ley30"

MEASURES = (
    "ingresos_totales",
    "gastos_personal",
    "liquidez",
    "dias_efectivo",
    "cfo",
    "participacion_regalias",
    "participacion_servicios",
    "participacion_matriculas",
    "hhi_fuentes",
    "endeudamiento",
    "tendencia_ingresos",
    "gp_ratio",
)

UNIT_YEARS = TableSpec(
    "unit_years",
    "row_id",
    {
        "row_id": "bigint",
        "anio": "int",
        "unidad": "string",
        **dict.fromkeys(MEASURES, "double"),
        "label": "int",
    },
)

CASE_MEASURES = (
    "liquidez",
    "dias_efectivo",
    "cfo",
    "hhi_fuentes",
    "gastos_personal",
    "tendencia_ingresos",
)

RISK_CASES = TableSpec(
    "risk_cases",
    "case_id",
    {"case_id": "bigint", **dict.fromkeys(CASE_MEASURES, "double"), "label": "int"},
)

_SCORE_COLUMN_TYPES = {
    "row_id": "bigint",
    "anio": "int",
    "unidad": "string",
    "y_true": "int",
    "prob": "double",
    "pred": "int",
}

MODEL_SCORES = TableSpec(
    "model_scores",
    "score_id",
    {
        "score_id": "bigint",
        "modelo": "string",
        "split": "string",
        **_SCORE_COLUMN_TYPES,
        "scored_at": "timestamp_ntz",
    },
)

BASELINE_SCORES = TableSpec("baseline_scores", None, _SCORE_COLUMN_TYPES)

BASELINE_METRICS = TableSpec(
    "baseline_metrics",
    None,
    {
        "split": "string",
        "n": "bigint",
        **dict.fromkeys(
            (
                "prevalencia",
                "roc_auc",
                "pr_auc",
                "brier",
                "log_loss",
                "precision",
                "recall",
                "f1",
            ),
            "double",
        ),
        **dict.fromkeys(("tn", "fp", "fn", "tp"), "bigint"),
    },
)

EXPORT_LINES = TableSpec(
    "export_lines",
    "line_id",
    {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)
