"""Small synthetic input tables in which nearly every row has a data quality issue.

Values are sampled from short lists so that nulls, NaN, boundary values, ties, duplicates and hot keys occur together.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from arpent import schemas
from tests.support import write_input

CODES = [
    *["75015"] * 16,
    *["75001", "75020", "75008.0", "69003", "13016", "1450"] * 2,
    *[
        "75116",
        "75000",
        "75021",
        "7500",
        "750011",
        "075015",
        "75 015",
        "75015 ",
        "75015\n",
        "+75015",
        "７５０１５",
    ],
    *["", ".0", "0", "CEDEX", "75015 CEDEX 15", "9999999999", None],
]
TOWNS = [
    "Évry",
    "Évry",
    "E\u0301vry",
    "ÉVRY",
    " évry ",
    "Evry",
    "Évry\t",
    "",
    "é" * 100,
    "é" * 101,
    None,
]
TYPES = [
    *["Appartement"] * 12,
    *["Maison"] * 2,
    "Local commercial",
    "Dépendance",
    "appartement",
    "Appartement ",
    None,
]
MUTATION_NATURES = [*["Vente"] * 12, "vente", "Echange", None]
STREETS = [
    "RUE HAUTE",
    "RUE HAUTE",
    "RUE HAUTE",
    "R HAUTE",
    "Rue Haute",
    "AVENUE BASSE",
    "",
    None,
]
ROOMS = [-1, 0, 1, 2, 3, 4, 5, 9, None]
PRICES = [0, -1500, 10_000, 10_000.01, 250_000, 250_000, 500_000, 90_000_000, None]
AREAS = [0, -3, 8.99, 9, 25, 50, 50, 500, 500.01, None]
SPECIAL_FLOATS = [math.nan, math.inf, -math.inf, -0.0]
COORDINATES = [
    (0, 0),
    (0, 0.001),
    (-0.001, -0.001),
    (180, 10),
    (-179.999, 10),
    (30, 89.999),
    (-150, 89.999),
    (181, 10),
]
COORDINATES += [
    (None, 48.0),
    (math.nan, math.nan),
    (2.35, 48.85),
    (2.35, 48.85),
    (2.35, 48.85),
]
# The second timestamp falls in the Europe/Paris daylight saving gap.
TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 6, 1),
    datetime(2024, 1, 1),
]
MEASURES = [
    0,
    1.005,
    -1.005,
    9000,
    9180,
    9180.45,
    10_000.5,
    99_999_999.994,
    None,
    math.nan,
]
OVERFLOW_MEASURES = [99_999_999.995, -1e8, 1e300, math.inf]

HEADERS = [
    ",".join(schemas.SALE_COLUMNS),
    ",".join(name.replace("_", " ").title() for name in reversed(schemas.SALE_COLUMNS)),
    ",".join(
        ["note", *(f'"{name.upper()}"' for name in schemas.SALE_COLUMNS), "code_postal"]
    ),
    ",".join(schemas.SALE_COLUMNS).replace("code_postal", " Code Postal"),
    "code_postal\t,type_local,nature_mutation,surface_reelle_bati,valeur_fonciere",
]
UNPARSEABLE_FIELDS = [
    *[
        "NA",
        '"NaN"',
        "#N/A",
        "<NA>",
        "None",
        '""',
        " ",
        "1 250 000",
        "45m2",
        "12d",
        "0x1F",
        "Infinity",
        "1e999",
    ],
    *[
        "1e5",
        "+7",
        "5.",
        ".5",
        " 12",
        "2.0",
        "99999999999",
        "17/03/2023",
        "2023-02-30",
        "2023-1-5",
        "2023-01-05T10",
    ],
    *['"Paris, ""20"""', "back\\slash"],
]


def write_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    mutations = [_generate_mutation(rng) for _ in range(900)]
    mutations += rng.choices(mutations, k=100) + [mutations[0]] * 50
    reissued = [
        row for row in mutations if row["snapshot_year"] == 2023 and rng.random() < 0.8
    ]
    reissued = [row for row in reissued if row["code_postal"] != "69003"]
    reissued += [
        {**_generate_mutation(rng), "snapshot_year": 2023, "code_postal": "75002"}
        for _ in range(30)
    ]
    files = _generate_files()
    tables = [
        (schemas.MUTATIONS, mutations),
        (schemas.MUTATIONS_REISSUED, reissued),
        (schemas.CSV_FILES, files),
        (
            schemas.CSV_LINES,
            [_generate_line(rng, index, files) for index in range(600)],
        ),
        (schemas.STORED_SALES, _generate_stored_sales(rng)),
        (schemas.STORED_PRICES, _generate_stored_prices(rng)),
        (schemas.PRICE_UPDATES, _generate_updates(rng)),
        (schemas.STORED_TRENDS, [_generate_trend(rng, index) for index in range(200)]),
        (
            schemas.STORED_RUNS,
            [{"id": 1, "date_run": TIMESTAMPS[0], "nb_total": 10}, {"id": 2}],
        ),
    ]
    for spec, rows in tables:
        write_input(output_dir, spec, rows)


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default: object, probability: float = 0.25
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_sale(rng: random.Random, year: int) -> dict:
    sale_date = date(year, 1, 1) + timedelta(days=rng.randrange(0, 365, 7))
    return {
        "date_mutation": _maybe_edge_case(
            rng,
            [None, date(1999, 5, 1), date(2022, 12, 31), date(2032, 2, 29)],
            sale_date,
            0.1,
        ),
        "nature_mutation": rng.choice(MUTATION_NATURES),
        "valeur_fonciere": _maybe_edge_case(
            rng, PRICES, rng.randrange(100, 900) * 1000
        ),
        "code_postal": rng.choice(CODES),
        "nom_commune": rng.choice(TOWNS),
        "type_local": rng.choice(TYPES),
        "surface_reelle_bati": _maybe_edge_case(rng, AREAS, rng.randrange(10, 120)),
        "nombre_pieces_principales": rng.choice(ROOMS),
    }


def _generate_mutation(rng: random.Random) -> dict:
    year = rng.choice([2019, 2022, 2023, 2023])
    sale = _generate_sale(rng, year)
    longitude, latitude = _maybe_edge_case(
        rng, COORDINATES, (2.35 + rng.random() / 50, 48.85 + rng.random() / 50), 0.5
    )
    return {
        **sale,
        "id_mutation": _maybe_edge_case(rng, [1], rng.randrange(1500), 0.1),
        "snapshot_year": year,
        "valeur_fonciere": _maybe_edge_case(
            rng,
            [*SPECIAL_FLOATS, 10_000.004, 123_456.785],
            sale["valeur_fonciere"],
            0.1,
        ),
        "surface_reelle_bati": _maybe_edge_case(
            rng, SPECIAL_FLOATS, sale["surface_reelle_bati"], 0.05
        ),
        "adresse_nom_voie": rng.choice(STREETS),
        "id_parcelle": _maybe_edge_case(
            rng,
            [None, "", "75", "75115-hot", "75115-hot"],
            f"7511{rng.randrange(250):03d}",
        ),
        "lot_numero": rng.choice(["1", "1", "2", "", None]),
        "surface_terrain": rng.choice([None, math.nan, 300]),
        "longitude": longitude,
        "latitude": latitude,
    }


def _generate_stored_sales(rng: random.Random) -> list[dict]:
    sales = [
        _generate_sale(rng, rng.choice([2019, 2020, 2022, 2023])) for _ in range(900)
    ]
    sales += rng.choices(sales, k=100)
    return [
        {**sale, "id": index, "created_at": rng.choice([*TIMESTAMPS, None])}
        for index, sale in enumerate(sales)
    ]


def _generate_stored_prices(rng: random.Random) -> list[dict]:
    districts = {"75001": 1, "75015": 7, "75016": 16, "75116": 16}
    values = [0, 9000, 9180, 9180.45, 10_000.5, 10_001.5, 10_001.25, None]
    keys = [
        (code, year, month)
        for code in districts
        for year in (2022, 2023)
        for month in range(14)
    ]
    return [
        {
            "id": index,
            "code_postal": code,
            "arrondissement": districts[code],
            "annee": year,
            "mois": month,
            **{name: rng.choice(values) for name in schemas.PRICE_MEASURES},
            "nb_transactions": rng.choice([0, 1, 2, 12_345_678, None]),
            "updated_at": rng.choice([*TIMESTAMPS, None]),
        }
        for index, (code, year, month) in enumerate(rng.sample(keys, 80))
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    updates = [
        {
            "update_id": index,
            "sent_at": rng.choice(TIMESTAMPS),
            "code_postal": rng.choice(CODES),
            "arrondissement": _maybe_edge_case(rng, [None], rng.randrange(20), 0.05),
            "annee": _maybe_edge_case(rng, [None, 2022, -1], 2023),
            "mois": rng.choice([0, 1, 1, 2, 3, 13, None]),
            **{
                name: _maybe_edge_case(
                    rng, OVERFLOW_MEASURES, rng.choice(MEASURES), 0.04
                )
                for name in schemas.PRICE_MEASURES
            },
            "nb_transactions": rng.choice([0, 5, None]),
        }
        for index in range(400)
    ]
    return updates + rng.choices(updates, k=60)


def _generate_trend(rng: random.Random, index: int) -> dict:
    return {
        "id": (index - 20) * 1_000_003,
        "arrondissement": rng.choice([1, 1, 2, None]),
        "annee": rng.choice([2022, 2023, None]),
        "mois": rng.choice([1, 2, None]),
        "prix_courant": rng.choice([9000, None]),
        "prix_precedent": rng.choice([9000, None]),
        "variation_pct": rng.choice([-9999.99, -2.01, -2, 0, 2, 2.01, None]),
        "created_at": rng.choice([*TIMESTAMPS, None]),
    }


def _generate_files() -> list[dict]:
    """Generate CSV file metadata. Files 7 and 8 get no lines, so the latest 2021 delivery is empty."""
    first_fetch = TIMESTAMPS[1]
    second_fetch = TIMESTAMPS[1] + timedelta(microseconds=5)
    deliveries = [(2023, second_fetch)] * 3 + [
        (2023, first_fetch),
        (2022, first_fetch),
        (2021, first_fetch),
        (2022, first_fetch),
    ]
    deliveries += [(2021, second_fetch), (2023, second_fetch)]
    return [
        {
            "file_id": index,
            "file_name": f"ventes {index}+é%20=a:b.csv" + ".gz" * (index % 2),
            "snapshot_year": year,
            "fetched_at": fetched_at,
            "header_line": HEADERS[index % len(HEADERS)],
        }
        for index, (year, fetched_at) in enumerate(deliveries)
    ]


def _generate_line(rng: random.Random, index: int, files: list[dict]) -> dict:
    file = rng.choice(files[:7])
    sale = _generate_sale(rng, file["snapshot_year"])
    columns = [
        name.strip('" \t').lower().replace(" ", "_")
        for name in file["header_line"].split(",")
    ]
    values = [
        "" if sale.get(name) is None else str(sale[name]).replace("\n", "")
        for name in columns
    ]
    fields = [
        _maybe_edge_case(
            rng,
            UNPARSEABLE_FIELDS,
            _maybe_edge_case(rng, [f'"{value}"'], value, 0.1),
            0.08,
        )
        for value in values
    ]
    malformed_lines = [
        "",
        "   ",
        "\t",
        file["header_line"],
        ",".join(fields[:-2]),
        ",".join([*fields, ""]),
        ",",
    ]
    return {
        "line_id": (index - 100) * 10**15,
        "file_id": _maybe_edge_case(rng, [99], file["file_id"], 0.02),
        "line_text": _maybe_edge_case(rng, malformed_lines, ",".join(fields), 0.15),
    }
