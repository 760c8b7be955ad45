"""End-to-end pipeline tests on a small file with hand-computed expected values."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from arpent import schemas
from arpent.operators.cleaning import clean_sales, normalize_column_names
from arpent.operators.constraints import ConstraintError
from arpent.operators.quality import QUALITY_COUNTS, QualityGateError, with_gate_result
from arpent.operators.rankings import top_districts
from arpent.operators.sales import repeat_sale_pairs
from arpent.plans import deliveries, reports
from arpent.plans.market_run import Periods, Step, run_market
from arpent.plans.runs import Run
from arpent.rules import LYON, City, Rules
from arpent.sources.lake import Lake
from arpent.sources.table import ParquetTable
from arpent.sources.warehouse import MarketMismatchError, Warehouse
from tests.sample_file import FILTERED_LINES, VALID_LINES, write_csv
from tests.support import make_apartment_sale, make_df, to_sorted_tuples

RESULT_TABLES = (
    schemas.SALES,
    schemas.DISTRICT_PRICES,
    schemas.MARKET_TRENDS,
    schemas.MONTHLY_SUMMARY,
)


@pytest.fixture
def start(spark, warehouse, tmp_path):
    def run_pipeline(source: str | DataFrame, **options: object):
        return run_market(
            spark, source, str(tmp_path / "lake"), warehouse.root, 2023, **options
        )

    return run_pipeline


def report(warehouse: Warehouse, name: str) -> list[str]:
    parts = sorted(Path(warehouse.report_path(name)).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def read_results(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        spec.name: to_sorted_tuples(
            warehouse.table(spec).read().drop("created_at", "updated_at")
        )
        for spec in RESULT_TABLES
    }


def test_yearly_run_end_to_end(start, warehouse, tmp_path):
    run = start(write_csv(tmp_path / "source" / "sales.csv.gz"))
    assert to_sorted_tuples(run.quality(), *QUALITY_COUNTS, "passed") == [
        (21, 7, 1, 3, 1, True)
    ]
    assert to_sorted_tuples(
        run.ranking(), "rang", "arrondissement", "mois", *schemas.PRICE_MEASURES
    ) == [
        (1, 1, 1, 11275, 11550, 10000, 12000, 4, 40),
        (2, 20, 1, 8080, 8080, 8000, 8160, 2, Decimal("254.5")),
        (3, 2, 1, 1000, 1000, 1000, 1000, 1, 10),
    ]
    assert to_sorted_tuples(run.global_stats()) == [
        (2023, 21, 7, 10000.0, pytest.approx(8894.29, abs=0.005))
    ]
    assert report(warehouse, "ranking_2023") == [
        "75001      |           11550 |           11275 |       4 |     40.0 m²",
        "75020      |            8080 |            8080 |       2 |    254.5 m²",
        "75002      |            1000 |            1000 |       1 |     10.0 m²",
    ]
    assert report(warehouse, "alerts_2023") == []


def test_run_resumed_after_interruptions_matches_full_rerun(
    start, warehouse, tmp_path, monkeypatch
):
    source = write_csv(tmp_path / "source" / "sales.csv")
    options = {"periods": Periods.MONTHS}
    original_save = ParquetTable._save
    written_paths = set()

    def fail_after_first_write_per_table(table, *args, **kwargs):
        original_save(table, *args, **kwargs)
        if table.path not in written_paths:
            written_paths.add(table.path)
            raise InterruptedError

    monkeypatch.setattr(ParquetTable, "_save", fail_after_first_write_per_table)
    for _ in range(7):
        with pytest.raises(InterruptedError):
            start(source, run=Run("unlucky"), **options)
    start(source, run=Run("unlucky"), **options)
    resumed_results = read_results(warehouse)
    assert to_sorted_tuples(warehouse.table(schemas.QUALITY_RUNS).read(), "run_id") == [
        ("unlucky",)
    ]

    rerun = start(source, run=Run("again"), **options)
    assert read_results(warehouse) == resumed_results
    assert to_sorted_tuples(warehouse.table(schemas.QUALITY_RUNS).read(), "run_id") == [
        ("again",),
        ("unlucky",),
    ]
    assert len(resumed_results["sales"]) == len(VALID_LINES)
    expected_trends = [(1, 1, None), (1, 2, 5), (2, 4, None), (20, 1, None), (20, 3, 2)]
    assert (
        to_sorted_tuples(rerun.trends(), "arrondissement", "mois", "variation_pct")
        == expected_trends
    )
    assert report(warehouse, "alerts_2023") == [
        "2023-02 Variation forte détectée: Arrondissement 1 -> 5.00%"
    ]


@pytest.mark.parametrize("lines", [FILTERED_LINES, []])
def test_quality_gate_failure_is_logged_once_and_loads_nothing(
    start, warehouse, tmp_path, lines
):
    source = write_csv(tmp_path / "source" / "sales.csv", lines)
    for _ in range(2):
        with pytest.raises(QualityGateError):
            start(source, run=Run("refused"))
    quality_runs_df = warehouse.table(schemas.QUALITY_RUNS).read()
    assert to_sorted_tuples(quality_runs_df, "nb_total", "taux_validite", "passed") == [
        (len(lines), 0.0, False)
    ]
    assert not any(warehouse.table(spec).exists() for spec in RESULT_TABLES)


def test_run_id_can_be_reused_across_years(spark, warehouse, tmp_path):
    source = write_csv(tmp_path / "source" / "sales.csv")
    lake_path = str(tmp_path / "lake")
    for year in (2022, 2023):
        run = run_market(
            spark,
            source,
            lake_path,
            warehouse.root,
            year,
            run=Run("today"),
            stop_after=Step.GATE,
        )
        assert to_sorted_tuples(run.quality(), "snapshot_year") == [(year,)]
    assert to_sorted_tuples(
        warehouse.table(schemas.QUALITY_RUNS).read(), "snapshot_year"
    ) == [(2022,), (2023,)]


def test_lake_retains_all_source_columns_for_repeat_sale_matching(
    spark, start, tmp_path
):
    extra_fields = "12,RUE BASSE,75101000AB0001,7,250,2.34,48.86"
    lines = [
        f"{sale_id},{line},{extra_fields}"
        for sale_id, line in enumerate(VALID_LINES[:1] + VALID_LINES[2:4])
    ]
    partition_dir = tmp_path / "source" / "snapshot_year=2023" / "fetched_at=2024-04-01"
    run = start(
        write_csv(
            partition_dir / "sales.csv", lines, ",".join(schemas.DELIVERED_COLUMNS)
        ),
        stop_after=Step.GATE,
    )
    landing_lake = Lake(spark, str(tmp_path / "landed"))
    deliveries.land_deliveries(spark, str(tmp_path / "source"), landing_lake)

    assert to_sorted_tuples(run.quality(), "nb_doublons") == [
        (1,)
    ], "duplicates are judged by the business columns"
    for lake in (Lake(spark, str(tmp_path / "lake")), landing_lake):
        assert lake.read().select(*schemas.DELIVERED_COLUMNS).dropna().count() == 3
        assert to_sorted_tuples(
            repeat_sale_pairs(lake.read()), "id_mutation", "days_held"
        ) == [(1, 26), (2, 0)]


@pytest.mark.parametrize(
    "other",
    [{"rules": Rules(city=LYON), "periods": Periods.MONTHS}, {"periods": Periods.YEAR}],
)
def test_city_or_granularity_mismatch_raises_and_leaves_results_unchanged(
    start, warehouse, tmp_path, other
):
    source = write_csv(
        tmp_path / "source" / "sales.csv",
        [*VALID_LINES, VALID_LINES[0].replace("75001", "69001")],
    )
    start(source, periods=Periods.MONTHS)
    before = read_results(warehouse), report(warehouse, "alerts_2023")
    with pytest.raises(MarketMismatchError, match="75001 to 75020 by month"):
        start(source, **other)
    assert (read_results(warehouse), report(warehouse, "alerts_2023")) == before


def test_reused_run_id_ingests_modified_file_and_skips_unchanged_file(start, tmp_path):
    path = tmp_path / "source" / "sales.csv"
    with pytest.raises(QualityGateError):
        start(write_csv(path, FILTERED_LINES), run=Run("today"))
    start(write_csv(path, VALID_LINES[:1]), run=Run("today"))
    corrected_run = start(
        write_csv(path, [VALID_LINES[0].replace("500000", "900000")]), run=Run("today")
    )
    assert to_sorted_tuples(corrected_run.ranking(), "prix_m2_median") == [(18_000,)]
    files = corrected_run.lake.read().inputFiles()
    assert start(str(path.parent), run=Run("today")).lake.read().inputFiles() == files


def test_reused_run_id_detects_changed_dataframe_source(spark, start, tmp_path):
    parquet_dir = str(tmp_path / "typed rows")
    make_df(schemas.MUTATIONS, [make_apartment_sale()] * 3).write.parquet(parquet_dir)
    source_dfs = [
        make_df(schemas.MUTATIONS, [make_apartment_sale()] * count) for count in (1, 2)
    ] + [spark.read.parquet(parquet_dir)]
    for count, df in enumerate(source_dfs, start=1):
        assert (
            start(df, run=Run("today"), stop_after=Step.LAKE).lake.read().count()
            == count
        )


def test_price_overflow_fails_run(start, tmp_path):
    with pytest.raises(ConstraintError, match="prix_m2_max"):
        start(
            write_csv(
                tmp_path / "source" / "sales.csv",
                [VALID_LINES[0].replace("500000", "5000000000")],
            )
        )


def test_quality_gate_requires_at_least_one_valid_row_per_thousand():
    counts_df = make_df(
        "nb_valides bigint, nb_total bigint", [(1, 1000), (1, 1001), (0, 0)]
    )
    assert to_sorted_tuples(with_gate_result(counts_df), "nb_total", "passed") == [
        (0, False),
        (1000, True),
        (1001, False),
    ]


def test_null_median_ranks_first_and_appears_in_report(warehouse):
    measures = {
        "annee": 2023,
        "mois": 1,
        "prix_m2_moyen": 1,
        "nb_transactions": 1,
        "surface_moyenne": 1,
    }
    rows = [
        {**measures, "code_postal": code, "prix_m2_median": median}
        for code, median in zip("ABC", [1, None, 2])
    ]
    reports.write_ranking(
        warehouse, top_districts(make_df(schemas.DISTRICT_PRICES, rows), 2023), 2023
    )
    assert [line[0] for line in report(warehouse, "ranking_2023")] == ["B", "C", "A"]


def test_cleaning_applies_custom_rules_and_is_idempotent():
    rules = Rules(
        city=City(base_code=6000, districts=3), property_type="Maison", max_area=60
    )
    houses = [
        make_apartment_sale(type_local="Maison", code_postal=code)
        for code in ("6002", "06003.0", "06004", "75001")
    ]
    df = make_df(
        schemas.MUTATIONS,
        [
            *houses,
            make_apartment_sale(code_postal="06001"),
            {**houses[0], "surface_reelle_bati": 61},
        ],
    )
    cleaned_df = clean_sales(df, rules)
    assert to_sorted_tuples(cleaned_df, "code_postal", "arrondissement") == [
        ("06002", 2),
        ("06003", 3),
    ]
    assert to_sorted_tuples(clean_sales(cleaned_df, rules)) == to_sorted_tuples(
        cleaned_df
    )


def test_cleaning_drops_all_rows_when_postal_column_is_misnamed():
    df = make_df(schemas.MUTATIONS, [make_apartment_sale()])
    assert (
        clean_sales(df.withColumnRenamed("code_postal", "Code Postal\t")).count() == 1
    )
    misnamed_df = df.withColumnRenamed("code_postal", " Code Postal")
    assert "_code_postal" in normalize_column_names(misnamed_df).columns
    assert clean_sales(misnamed_df).isEmpty()
