"""DuckDB SQL shared by the ``_sql`` modules. It is written for clarity and shares no code with the jobs."""

SALE_COLUMNS_SQL = """date_mutation, nature_mutation, valeur_fonciere, code_postal, nom_commune, type_local,
    surface_reelle_bati, nombre_pieces_principales"""
MEASURES = "prix_m2_moyen, prix_m2_median, prix_m2_min, prix_m2_max, nb_transactions, surface_moyenne"

TRUNCATED_CODE = "split_part(code_postal, '.', 1)"
PADDED_CODE = f"CASE WHEN code_postal IS NOT NULL THEN lpad({TRUNCATED_CODE}, greatest(length({TRUNCATED_CODE}), 5)::INT, '0') END"
IS_DISTRICT = f"regexp_full_match({TRUNCATED_CODE}, '750(0[1-9]|1[0-9]|20)')"
HAS_AREA = "(surface_reelle_bati BETWEEN 9 AND 500 AND isfinite(surface_reelle_bati))"
HAS_PRICE = "(valeur_fonciere > 10000 AND isfinite(valeur_fonciere))"
IS_FLAT = f"(nature_mutation = 'Vente' AND type_local = 'Appartement' AND {HAS_AREA} AND {HAS_PRICE})"
IS_VALID_SALE = f"({IS_FLAT} AND {IS_DISTRICT})"
PRICE_M2 = "valeur_fonciere::DOUBLE / surface_reelle_bati::DOUBLE"
YEAR_AND_MONTH = "year(date_mutation) AS annee, month(date_mutation) AS mois"


def department(code: str) -> str:
    return f"nullif(regexp_extract({code}, '^[0-9][0-9]'), '')"


def nan_to_null(value: str) -> str:
    """Uses ``isnan``, since DuckDB decides comparisons with NaN from Parquet statistics that leave NaN out."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def rounded(value: str, decimals: int = 2) -> str:
    """Half up to eight decimals, then to ``decimals``; null for NaN and infinity."""
    return f"round(TRY_CAST({value} AS DECIMAL(38, 8)), {decimals})"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def with_change(pairs: str) -> str:
    """Add ``variation_pct`` to rows of ``prix_courant`` and ``prix_precedent``, in exact integer arithmetic."""
    gain = "((prix_courant - prix_precedent) * 100)::HUGEINT"
    base = "nullif((prix_precedent * 100)::HUGEINT, 0)"
    hundredths = f"sign({gain}) * sign({base}) * ((20000 * abs({gain}) + abs({base})) // (2 * abs({base})))"
    return f"(SELECT *, ({hundredths})::DECIMAL(30, 0) * 0.01 AS variation_pct FROM ({pairs}))"


def with_department(rows: str) -> str:
    return f"(SELECT * REPLACE ({PADDED_CODE} AS code_postal), {department(PADDED_CODE)} AS dept FROM {rows})"


def kept(rows: str) -> str:
    return f"""(
        SELECT * REPLACE ({TRUNCATED_CODE} AS code_postal), TRY_CAST({TRUNCATED_CODE} AS INT) - 75000 AS arrondissement,
            {PRICE_M2} AS prix_m2, {YEAR_AND_MONTH}
        FROM {rows} WHERE {IS_VALID_SALE})"""


def flats(rows: str) -> str:
    return f"(SELECT *, {PRICE_M2} AS prix_m2, {YEAR_AND_MONTH} FROM {with_department(rows)} WHERE {IS_FLAT})"


def quality_counts(rows: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, count(*) AS nb_total, {count_where(IS_VALID_SALE)} AS nb_valides,
            {count_where("valeur_fonciere <= 10000")} AS nb_prix_aberrant,
            {count_where(f"NOT {HAS_AREA}")} AS nb_surface_aberrante,
            count(*) - count(DISTINCT row({SALE_COLUMNS_SQL})) AS nb_doublons
        FROM {rows} GROUP BY ALL)"""


ROUNDED_MEASURES = f"""
    {rounded("avg(prix_m2)")} AS prix_m2_moyen, {rounded("median(prix_m2)")} AS prix_m2_median,
    {rounded("min(prix_m2)")} AS prix_m2_min, {rounded("max(prix_m2)")} AS prix_m2_max,
    count(*) AS nb_transactions, {rounded("avg(surface_reelle_bati)")} AS surface_moyenne"""

PRICED_SALES = f"""(
    SELECT *, {PRICE_M2} AS prix_m2, {department("code_postal")} AS dept, {YEAR_AND_MONTH},
        year(date_mutation) * 12 + month(date_mutation) - 1 AS t
    FROM stored_sales WHERE valeur_fonciere > 0 AND surface_reelle_bati > 0)"""
DATED_SALES = (
    f"(FROM {PRICED_SALES} WHERE code_postal IS NOT NULL AND date_mutation IS NOT NULL)"
)

SINGLE_FLAT_ROWS = """(
    FROM (SELECT DISTINCT * FROM mutations WHERE type_local = 'Appartement')
    QUALIFY count(*) OVER (PARTITION BY id_mutation) = 1)"""

_DECIMAL_MEASURES = (
    "prix_m2_moyen",
    "prix_m2_median",
    "prix_m2_min",
    "prix_m2_max",
    "surface_moyenne",
)
_MEASURES_FIT = [
    f"({name} IS NULL OR isnan({name}) OR abs({rounded(name)}) < 100000000)"
    for name in _DECIMAL_MEASURES
]
ACCEPTED_UPDATES = f"""(
    SELECT * REPLACE ({", ".join(f"{rounded(name)} AS {name}" for name in _DECIMAL_MEASURES)})
    FROM price_updates
    WHERE length(code_postal) <= 10 AND arrondissement IS NOT NULL AND annee IS NOT NULL AND mois IS NOT NULL
        AND {" AND ".join(_MEASURES_FIT)})"""


def csv_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',((?:[^,"]|"[^"]*")*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


HEADERS = f"""(
    SELECT *, list_transform(
        {csv_fields("header_line")}, lambda n: trim(replace(lower(n), ' ', '_'), e'\\t\\r\\n')) AS names
    FROM csv_files)"""


def parsed(**types: str) -> str:
    """The rows of all archived files, with the given columns in the given DuckDB types."""
    patterns = {
        "DATE": r"\d{4}-\d\d-\d\d",
        "BIGINT": r"[+-]?\d+",
        "INT": r"[+-]?\d+",
        "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    }
    missing = "'', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None'"

    def value(name: str, sql_type: str) -> str:
        text = f"fields[list_position(names, '{name}')]"
        if sql_type == "VARCHAR":
            return f"CASE WHEN {text} NOT IN ({missing}) THEN {text} END"
        finite = (
            f" AND isfinite(TRY_CAST({text} AS DOUBLE))" if sql_type == "DOUBLE" else ""
        )
        readable = f"regexp_full_match({text}, '{patterns[sql_type]}'){finite}"
        return f"CASE WHEN {readable} THEN TRY_CAST({text} AS {sql_type}) END"

    return f"""(
        SELECT file_id, file_name, snapshot_year, fetched_at,
            {", ".join(f"{value(name, sql_type)} AS {name}" for name, sql_type in types.items())}
        FROM (SELECT *, {csv_fields("line_text")} AS fields FROM csv_lines) JOIN {HEADERS} USING (file_id)
        WHERE trim(line_text, ' ') != '' AND len(fields) <= len(names))"""


SALE_TYPES = {
    "date_mutation": "DATE",
    "nature_mutation": "VARCHAR",
    "valeur_fonciere": "DOUBLE",
    "code_postal": "VARCHAR",
    "nom_commune": "VARCHAR",
    "type_local": "VARCHAR",
    "surface_reelle_bati": "DOUBLE",
    "nombre_pieces_principales": "INT",
}
PARSED = parsed(**SALE_TYPES)
LATEST_PARSED = f"""(
    FROM {PARSED} SEMI JOIN (SELECT snapshot_year, max(fetched_at) AS fetched_at FROM csv_files GROUP BY ALL)
    USING (snapshot_year, fetched_at))"""
