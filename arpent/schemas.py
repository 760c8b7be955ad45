"""Schema definitions for all tables.

Column names follow the French source data: ``mutation`` is a transaction, ``valeur_fonciere`` its price,
``surface_reelle_bati`` the built area, ``type_local`` the property type, ``commune`` a town,
``arrondissement`` a city district, and ``annee`` and ``mois`` are year and month.
"""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, constraints and file layout.

    Attributes:
        name: The table name, also used as its directory name.
        columns: SQL type by column name. ``varchar(n)`` is stored as a string of at most ``n`` characters.
        key: The unique key columns, if any.
        required: The non-nullable columns.
        partition_by: The partition columns.
        sort_by: The sort order within each file, which lets readers skip row groups.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def spark_type(self, column: str) -> str:
        sql_type = self.columns[column]
        return "string" if sql_type.startswith("varchar") else sql_type

    def type_arguments(self, type_name: str) -> dict[str, list[int]]:
        """Map each column of the given type to its type arguments, such as ``[10, 2]`` for ``decimal(10,2)``."""
        return {
            column: [
                int(arg)
                for arg in sql_type.removeprefix(type_name).strip("()").split(",")
            ]
            for column, sql_type in self.columns.items()
            if sql_type.startswith(f"{type_name}(")
        }

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {self.spark_type(column)}" for column in self.columns
        )


# The business columns of a sale, which are parsed from the source and stored in the warehouse.
SALE_COLUMNS = {
    "date_mutation": "date",
    "nature_mutation": "string",
    "valeur_fonciere": "double",
    "code_postal": "string",
    "nom_commune": "string",
    "type_local": "string",
    "surface_reelle_bati": "double",
    "nombre_pieces_principales": "int",
}
# All source file columns: the business columns plus the sale's id, address, parcel, lot, land area and coordinates.
DELIVERED_COLUMNS = {
    "id_mutation": "bigint",
    **SALE_COLUMNS,
    "adresse_numero": "int",
    "adresse_nom_voie": "string",
    "id_parcelle": "string",
    "lot_numero": "string",
    "surface_terrain": "double",
    "longitude": "double",
    "latitude": "double",
}
STORED_SALE_COLUMNS = {
    **SALE_COLUMNS,
    "nature_mutation": "varchar(50)",
    "valeur_fonciere": "decimal(15,2)",
    "code_postal": "varchar(10)",
    "nom_commune": "varchar(100)",
    "type_local": "varchar(50)",
    "surface_reelle_bati": "decimal(10,2)",
}

PRICE_KEY = ("code_postal", "annee", "mois")
PRICE_MEASURES = {
    "prix_m2_moyen": "decimal(10,2)",
    "prix_m2_median": "decimal(10,2)",
    "prix_m2_min": "decimal(10,2)",
    "prix_m2_max": "decimal(10,2)",
    "nb_transactions": "bigint",
    "surface_moyenne": "decimal(10,2)",
}
SUMMARY_KEY = ("code_postal", "nom_commune", "annee", "mois")

_MONTH = {"annee": "int", "mois": "int"}
_DISTRICT_MONTH = {"code_postal": "varchar(10)", "arrondissement": "int", **_MONTH}
_TOWN_MONTH = {"code_postal": "string", "nom_commune": "string", **_MONTH}
_PRICE_PAIR = {"prix_courant": "decimal(10,2)", "prix_precedent": "decimal(10,2)"}
_DELIVERY = {"snapshot_year": "int", "fetched_at": "timestamp_ntz"}
_UPDATE_VERSION = {"sent_at": "timestamp_ntz", "update_id": "bigint"}

# Input tables.

MUTATIONS = TableSpec(
    "mutations", {"id_mutation": "bigint", "snapshot_year": "int", **DELIVERED_COLUMNS}
)
MUTATIONS_REISSUED = TableSpec("mutations_reissued", MUTATIONS.columns)
CSV_FILES = TableSpec(
    "csv_files",
    {"file_id": "bigint", "file_name": "string", **_DELIVERY, "header_line": "string"},
)
CSV_LINES = TableSpec(
    "csv_lines", {"line_id": "bigint", "file_id": "bigint", "line_text": "string"}
)
PRICE_UPDATES = TableSpec(
    "price_updates",
    {
        **_UPDATE_VERSION,
        **_DISTRICT_MONTH,
        **dict.fromkeys(PRICE_MEASURES, "double"),
        "code_postal": "string",
        "nb_transactions": "int",
    },
)

# Exports from the legacy warehouse, which used surrogate keys.

STORED_SALES = TableSpec(
    "stored_sales",
    {"id": "bigint", **STORED_SALE_COLUMNS, "created_at": "timestamp_ntz"},
)
STORED_PRICES = TableSpec(
    "district_prices",
    {
        "id": "bigint",
        **_DISTRICT_MONTH,
        **PRICE_MEASURES,
        "nb_transactions": "int",
        "updated_at": "timestamp_ntz",
    },
)
STORED_TRENDS = TableSpec(
    "trend_history",
    {
        "id": "bigint",
        "arrondissement": "int",
        **_MONTH,
        **_PRICE_PAIR,
        "variation_pct": "decimal(6,2)",
        "created_at": "timestamp_ntz",
    },
    key=("id",),
    required=("id",),
)
STORED_RUNS = TableSpec(
    "quality_runs",
    {
        "id": "bigint",
        "date_run": "timestamp_ntz",
        "nb_total": "int",
        "nb_valides": "int",
        "taux_validite": "double",
        "nb_prix_aberrant": "int",
        "nb_doublons": "int",
    },
)

# Tables written by batch jobs.

SALES = TableSpec(
    "sales",
    {"snapshot_year": "int", **STORED_SALE_COLUMNS, "created_at": "timestamp_ntz"},
    partition_by=("snapshot_year",),
    sort_by=("code_postal", "date_mutation"),
)
REJECTED_SALES = TableSpec(
    "rejected_sales",
    {
        "snapshot_year": "int",
        **SALE_COLUMNS,
        "created_at": "timestamp_ntz",
        "breach": "string",
    },
    partition_by=("snapshot_year",),
)
DISTRICT_PRICES = TableSpec(
    "district_prices",
    {**_DISTRICT_MONTH, **PRICE_MEASURES, "updated_at": "timestamp_ntz"},
    key=PRICE_KEY,
    required=tuple(_DISTRICT_MONTH),
    partition_by=("annee",),
    sort_by=("code_postal", "mois"),
)
REJECTED_UPDATES = TableSpec(
    "rejected_updates",
    {"run_id": "string", **PRICE_UPDATES.columns, "breach": "string"},
    partition_by=("run_id",),
)
YEARLY_PRICES = TableSpec(
    "yearly_prices",
    {
        "code_postal": "varchar(10)",
        "annee": "int",
        "fetched_at": "timestamp_ntz",
        "nb_transactions": "bigint",
        "prix_m2_median": "decimal(10,2)",
    },
    key=("code_postal", "annee"),
    required=("code_postal", "annee"),
    partition_by=("annee",),
)
POSTAL_PRICES = TableSpec(
    "postal_prices",
    {
        "code_postal": "varchar(10)",
        **_MONTH,
        "nb_transactions": "bigint",
        "prix_m2_median": "decimal(10,2)",
    },
    key=PRICE_KEY,
    required=PRICE_KEY,
)
QUALITY_RUNS = TableSpec(
    "quality_runs",
    {
        "run_id": "string",
        "date_run": "timestamp_ntz",
        **_DELIVERY,
        "nb_total": "bigint",
        "nb_valides": "bigint",
        "taux_validite": "double",
        "nb_prix_aberrant": "bigint",
        "nb_surface_aberrante": "bigint",
        "nb_doublons": "bigint",
        "passed": "boolean",
    },
    key=("run_id", *_DELIVERY),
    partition_by=("run_id", "snapshot_year"),
)
MARKET_TRENDS = TableSpec(
    "market_trends",
    {
        **_DISTRICT_MONTH,
        **_PRICE_PAIR,
        "variation_pct": "decimal(15,2)",
        "created_at": "timestamp_ntz",
    },
    key=PRICE_KEY,
    partition_by=("annee",),
)
# Only rows migrated from the legacy warehouse have an id.
TREND_HISTORY = TableSpec(
    "trend_history",
    {**STORED_TRENDS.columns, "run_id": "string"},
    partition_by=("annee",),
)
COMPACTED_TRENDS = TableSpec(
    "compacted_trends",
    {
        "arrondissement": "int",
        **_MONTH,
        **STORED_TRENDS.columns,
        "nb_copies": "bigint",
        "nb_versions": "bigint",
    },
    key=("arrondissement", *_MONTH),
    partition_by=("annee",),
)
MONTHLY_SUMMARY = TableSpec(
    "monthly_summary",
    {
        **_TOWN_MONTH,
        "nb_transactions": "bigint",
        "prix_moyen_m2": "decimal(17,0)",
        "prix_median_m2": "double",
    },
    key=SUMMARY_KEY,
    partition_by=("annee",),
    sort_by=("code_postal", "mois"),
)
PRICE_SKETCHES = TableSpec(
    "price_sketches",
    {"code_postal": "string", **_MONTH, "bins": "map<int,bigint>"},
    key=PRICE_KEY,
    sort_by=PRICE_KEY,
)
SALES_BY_YEAR = TableSpec(
    "sales_by_year",
    {
        "id": "bigint",
        "annee": "int",
        **{column: STORED_SALES.spark_type(column) for column in STORED_SALES.columns},
    },
    partition_by=("annee",),
    sort_by=("code_postal", "date_mutation"),
)
PARCEL_REGISTER = TableSpec(
    "parcel_register",
    {
        "id_parcelle": "string",
        "nb_lignes": "bigint",
        "nb_mutations": "bigint",
        "nb_lots": "bigint",
        "last_mutation": "bigint",
        "date_mutation": "date",
        "valeur_fonciere": "double",
        "adresse_nom_voie": "string",
        "adresse_numero": "int",
        "longitude": "double",
        "latitude": "double",
        "surface_terrain": "double",
    },
    key=("id_parcelle",),
    sort_by=("id_parcelle",),
)
QUARANTINE = TableSpec(
    "quarantine",
    {
        "line_id": "bigint",
        "file_id": "bigint",
        "reason": "string",
        "nb_fields": "int",
        "nb_expected": "int",
        "line_text": "string",
    },
    key=("line_id",),
    partition_by=("reason",),
)

# Tables maintained by streaming jobs.

STREAMED_ROWS = TableSpec(
    "streamed_rows",
    {"batch_id": "bigint", **_DELIVERY, "file_id": "bigint", **SALE_COLUMNS},
    partition_by=("batch_id", *_DELIVERY),
)
FILE_COUNTS = TableSpec(
    "file_counts",
    {
        "batch_id": "bigint",
        "file_id": "bigint",
        "nb_total": "bigint",
        "nb_valides": "bigint",
    },
    key=("batch_id", "file_id"),
    partition_by=("batch_id",),
)
EDITION_PRICES = TableSpec(
    "edition_prices",
    {
        "snapshot_year": "int",
        "code_postal": "string",
        "fetched_at": "timestamp_ntz",
        "nb_transactions": "bigint",
        "prix_m2_moyen": "double",
    },
    key=("snapshot_year", "code_postal"),
)
LIVE_SUMMARY = TableSpec(
    "live_summary",
    {
        **_TOWN_MONTH,
        "nb_transactions": "bigint",
        "prix_m2_moyen": "double",
        "prix_m2_min": "double",
        "prix_m2_max": "double",
    },
    key=SUMMARY_KEY,
    partition_by=("annee",),
    sort_by=("code_postal", "mois"),
)
LIVE_PRICES = TableSpec(
    "live_prices",
    {**_DISTRICT_MONTH, **PRICE_MEASURES, **_UPDATE_VERSION},
    key=PRICE_KEY,
    required=tuple(_DISTRICT_MONTH),
    partition_by=("annee",),
)
DISTINCT_SALES = TableSpec(
    "distinct_sales",
    {
        "batch_id": "bigint",
        "annee": "int",
        **{column: STORED_SALES.spark_type(column) for column in SALE_COLUMNS},
    },
    partition_by=("batch_id", "annee"),
)
LOAD_WINDOWS = TableSpec(
    "load_windows",
    {
        "window_start": "date",
        "nb_total": "bigint",
        "nb_prix_aberrant": "bigint",
        "nb_surface_aberrante": "bigint",
        "nb_late": "bigint",
    },
    key=("window_start",),
)
OFF_MARKET_SALES = TableSpec(
    "off_market_sales",
    {
        "id": "bigint",
        "code_postal": "string",
        "prix_m2": "double",
        "prix_reference": "decimal(10,2)",
        "side": "string",
    },
    key=("id",),
)
LIVE_MEDIANS = TableSpec(
    "live_medians",
    {
        "code_postal": "string",
        **_MONTH,
        "prix_m2_median": "decimal(10,2)",
        **_UPDATE_VERSION,
    },
    key=PRICE_KEY,
    required=PRICE_KEY,
    partition_by=("annee",),
)
LIVE_ALERTS = TableSpec(
    "live_alerts",
    {
        "code_postal": "string",
        **_MONTH,
        **_PRICE_PAIR,
        "variation_pct": "decimal(15,2)",
    },
    key=PRICE_KEY,
    partition_by=("annee",),
)
