"""Tests for Parquet tables, the data lake, the materialized summary and shared scratch storage."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from arpent import schemas, scratch
from arpent.operators.constraints import ConstraintError
from arpent.plans import loads, summary
from arpent.plans.compaction import compact_table
from arpent.plans.runs import Run
from arpent.sources.inputs import read_input
from arpent.sources.lake import Lake
from arpent.sources.table import ParquetTable, UnfinishedWriteError
from tests.support import (
    assert_same_rows,
    make_apartment_sale,
    make_df,
    to_sorted_tuples,
)

EARLIER = Run("earlier", datetime(2024, 1, 1))
LATER = Run("later", datetime(2024, 2, 1))


def price(postal_code: str, median: float | None = 100, **overrides: object) -> dict:
    return {
        "code_postal": postal_code,
        "arrondissement": 1,
        "annee": 2023,
        "mois": 1,
        "prix_m2_median": median,
        **overrides,
    }


def prices(*rows: dict):
    return make_df(schemas.PRICE_UPDATES, rows).withColumnRenamed(
        "sent_at", "updated_at"
    )


def test_upsert_inserts_updates_and_never_deletes(warehouse):
    loads.load_prices(warehouse, prices(price("A"), price("B")), EARLIER)
    count = loads.load_prices(
        warehouse, prices(price("B", None, arrondissement=9), price("C", 1.005)), LATER
    )
    stored = warehouse.table(schemas.DISTRICT_PRICES).read()
    assert count == 2
    assert to_sorted_tuples(
        stored, "code_postal", "arrondissement", "prix_m2_median", "updated_at"
    ) == [
        ("A", 1, 100, EARLIER.started_at),
        ("B", 1, None, LATER.started_at),
        ("C", 1, Decimal("1.01"), LATER.started_at),
    ]


def test_upsert_does_not_rewrite_unaffected_partitions(warehouse):
    table = warehouse.table(schemas.DISTRICT_PRICES)
    table.upsert(prices(price("A", annee=2022), price("A")))
    files_before = table.read(2022).inputFiles()
    table.upsert(prices(price("B")))
    assert table.read(2022).inputFiles() == files_before
    assert not list(
        Path(f"{table.path}.state").rglob("*.parquet")
    ), "no staged copy stays behind"


@pytest.mark.parametrize(
    ("bad_row", "rule"),
    [
        (price("B", mois=None), "not_null"),
        (price("B" * 11), "length"),
        (price("B", 99_999_999.995), "precision"),
        (price("good"), "unique"),
    ],
)
def test_single_constraint_violation_rejects_entire_upsert(warehouse, bad_row, rule):
    table = warehouse.table(schemas.DISTRICT_PRICES)
    table.replace(prices(price("A")))
    with pytest.raises(ConstraintError, match=rule):
        table.upsert(prices(price("good"), bad_row))
    assert to_sorted_tuples(table.read(), "code_postal") == [("A",)]


def test_rejected_upsert_counts_violations_across_partitions(warehouse):
    df = prices(
        *(
            price(postal_code, annee=year)
            for year in (2022, 2023)
            for postal_code in ("A", "A", "B" * 11)
        )
    )
    with pytest.raises(
        ConstraintError, match=r"length\(code_postal\): 2; unique\(.*\): 2$"
    ):
        warehouse.table(schemas.DISTRICT_PRICES).upsert(df)


def test_upsert_requires_key_to_include_partition_columns(warehouse):
    table = warehouse.table(schemas.SALES)
    with pytest.raises(ValueError, match="needs a key"):
        table.upsert(table.empty())


def test_insert_rejects_existing_key(warehouse):
    table = warehouse.table(schemas.DISTRICT_PRICES)
    table.insert(prices(price("A")))
    with pytest.raises(ConstraintError, match="unique"):
        table.insert(prices(price("A"), price("B")))
    table.insert(prices(price("B")))
    assert to_sorted_tuples(table.read(), "code_postal") == [("A",), ("B",)]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("adaptive", [True, False])
def test_replace_fails_on_overflow_and_preserves_existing_rows(
    warehouse, configure, ansi, adaptive
):
    configure("spark.sql.ansi.enabled", ansi)
    configure("spark.sql.adaptive.enabled", adaptive)
    table = warehouse.table(schemas.DISTRICT_PRICES)
    table.replace(prices(price("A")))
    with pytest.raises(
        PySparkException, match="prix_m2_median breaks its precision rule"
    ):
        table.replace(prices(price("B", 1e12)))
    assert to_sorted_tuples(table.read(), "code_postal") == [("A",)]


def test_upsert_interrupted_during_partition_swap_recovers_without_data_loss(
    warehouse, monkeypatch
):
    table = warehouse.table(schemas.DISTRICT_PRICES)
    table.replace(prices(price("A")))

    def truncate_files_and_interrupt(*_args, **_kwargs):
        for path in Path(table.path).glob("annee=2023/*.parquet"):
            path.write_bytes(b"")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ParquetTable, "_save", truncate_files_and_interrupt)
        table.upsert(prices(price("B")))
    with pytest.raises(UnfinishedWriteError):
        table.read()
    table.upsert(prices(price("C")))
    assert to_sorted_tuples(table.read(), "code_postal") == [("A",), ("B",), ("C",)]


def test_partially_replaced_partition_is_unreadable_until_rewritten(
    warehouse, monkeypatch
):
    table = warehouse.table(schemas.DISTRICT_PRICES)
    table.replace(prices(price("A", annee=2022), price("A")))

    def delete_files_and_interrupt(*_args, **_kwargs):
        for path in Path(table.path).glob("annee=2023/*"):
            path.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ParquetTable, "_save", delete_files_and_interrupt)
        table.replace(prices(price("B")), 2023)
    for partition_values in ([], [2023]):
        with pytest.raises(UnfinishedWriteError):
            table.read(*partition_values)
    assert table.read(2022).count() == 1
    table.replace(prices(price("B")), 2023)
    assert to_sorted_tuples(table.read(), "annee", "code_postal") == [
        (2022, "A"),
        (2023, "B"),
    ]


@pytest.mark.parametrize("stored", [[], [price("A", annee=2022), price("A")]])
def test_interrupted_replace_partitions_fails_reads_until_retried(
    warehouse, monkeypatch, stored
):
    table = warehouse.table(schemas.DISTRICT_PRICES)
    if stored:
        table.replace(prices(*stored))

    def create_dir_and_interrupt(*_args, **_kwargs):
        Path(table.path).mkdir(exist_ok=True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ParquetTable, "_save", create_dir_and_interrupt)
        table.replace_partitions(prices(price("B")))
    with pytest.raises(UnfinishedWriteError):
        table.read()
    table.replace_partitions(prices(price("B")))
    assert to_sorted_tuples(table.read(), "annee", "code_postal") == [
        (2022, "A")
    ] * bool(stored) + [(2023, "B")]


def test_rejects_path_traversal_in_partition_value_and_run_id(warehouse):
    table = warehouse.table(schemas.QUALITY_RUNS)
    with pytest.raises(ValueError, match="does not name a folder"):
        table.replace(table.empty(), "x/../..")
    with pytest.raises(ValueError, match="run id"):
        Run("../x")


def test_apply_price_updates_is_idempotent_and_stores_rejected_rows(warehouse):
    first = price("A", 1, update_id=1, sent_at=EARLIER.started_at, arrondissement=5)
    second = price("A", 2, update_id=2, sent_at=LATER.started_at, arrondissement=6)
    too_large = price("A", 1e9, update_id=3, sent_at=LATER.started_at)
    updates = make_df(schemas.PRICE_UPDATES, [second, first, second, too_large])
    for run in (EARLIER, LATER):
        assert loads.apply_price_updates(warehouse, updates, run) == 2
        stored = warehouse.table(schemas.DISTRICT_PRICES).read()
        assert to_sorted_tuples(
            stored, "arrondissement", "prix_m2_median", "updated_at"
        ) == [(5, 2, LATER.started_at)]
        rejected = warehouse.table(schemas.REJECTED_UPDATES).read(run.id)
        assert to_sorted_tuples(rejected, "update_id", "breach") == [
            (3, "prix_m2_median:precision")
        ]


def test_reloading_sales_overwrites_year_partition_even_when_result_is_empty(warehouse):
    sales_table = warehouse.table(schemas.SALES)
    rejected_table = warehouse.table(schemas.REJECTED_SALES)
    initial_rows = [
        make_apartment_sale(snapshot_year=2022),
        make_apartment_sale(),
        make_apartment_sale(nom_commune="é" * 101),
        make_apartment_sale(valeur_fonciere=1e13),
    ]
    loads.load_sales(
        warehouse, make_df(schemas.MUTATIONS, initial_rows), [2022, 2023], EARLIER
    )
    assert to_sorted_tuples(sales_table.read(), "snapshot_year") == [(2022,), (2023,)]
    assert to_sorted_tuples(rejected_table.read(), "breach") == [
        ("nom_commune:length",),
        ("valeur_fonciere:precision",),
    ]

    loads.load_sales(
        warehouse,
        make_df(schemas.MUTATIONS, [make_apartment_sale(type_local="Maison")]),
        [2023],
        LATER,
    )
    assert to_sorted_tuples(sales_table.read(), "snapshot_year", "created_at") == [
        (2022, EARLIER.started_at)
    ]
    assert rejected_table.read().isEmpty()


def test_trend_history_appends_on_every_run_unless_variation_overflows(warehouse):
    def append_history(*medians: float) -> None:
        rows = [
            price("A", median, mois=month)
            for month, median in enumerate(medians, start=1)
        ]
        loads.append_trend_history(
            warehouse, make_df(schemas.DISTRICT_PRICES, rows), 2023, Run()
        )

    append_history(100, 0, 50)
    append_history(100, 0, 50)
    with pytest.raises(ConstraintError, match="variation_pct"):
        append_history(1, 101)
    history = warehouse.table(schemas.TREND_HISTORY).read()
    assert (
        to_sorted_tuples(history, "mois", "variation_pct")
        == [(1, None)] * 2 + [(2, -100)] * 2 + [(3, None)] * 2
    )


def test_lake_overwrites_entire_year_or_only_incoming_departments(spark, tmp_path):
    def make_sales_df(*postal_codes: str | None, year: int = 2023):
        return make_df(
            schemas.MUTATIONS,
            [
                make_apartment_sale(code_postal=code, snapshot_year=year)
                for code in postal_codes
            ],
        )

    lake = Lake(spark, str(tmp_path / "lake"))
    with pytest.raises(FileNotFoundError):
        lake.read()
    lake.append(
        make_sales_df("1450", "75001", None).union(make_sales_df("75001", year=2022))
    )

    for _ in range(2):
        lake.replace_departments(make_sales_df("75002", "CEDEX"))
        assert to_sorted_tuples(lake.read(2023), "dept", "code_postal") == [
            (None, "CEDEX"),
            ("01", "1450"),
            ("75", "75002"),
        ]
    assert [path.split("/")[-3:-1] for path in lake.read(2023, "01").inputFiles()] == [
        ["annee=2023", "dept=01"]
    ]

    lake.replace_year(make_sales_df("69001"), 2023)
    assert to_sorted_tuples(lake.read(), "annee", "dept") == [
        (2022, "75"),
        (2023, "69"),
    ]
    assert [
        path.name for path in (tmp_path / "lake" / "annee=2023").glob("dept=*")
    ] == ["dept=69"]
    assert lake.read(2023, "75").isEmpty()
    assert to_sorted_tuples(lake.read(dept="75"), "annee") == [(2022,)]


def test_summary_changes_on_refresh_but_not_on_second_create(warehouse):
    def make_sales_df(*amounts: float):
        rows = [
            make_apartment_sale(
                valeur_fonciere=amount, surface_reelle_bati=1, nom_commune=None
            )
            for amount in amounts
        ]
        return make_df(schemas.STORED_SALES, rows)

    def read_summary() -> list[tuple]:
        df = warehouse.table(schemas.MONTHLY_SUMMARY).read()
        return to_sorted_tuples(
            df, "nb_transactions", "prix_moyen_m2", "prix_median_m2"
        )

    Path(warehouse.table(schemas.MONTHLY_SUMMARY).path, "_temporary").mkdir(
        parents=True
    )
    assert summary.create_summary(
        warehouse, make_sales_df(10, 11)
    ), "a half-written folder is not a summary"
    assert not summary.create_summary(warehouse, make_sales_df(20))
    assert read_summary() == [(2, 11, 10.5)]
    summary.refresh_summary(warehouse, make_sales_df(20))
    assert read_summary() == [(1, 20, 20.0)]


def test_incremental_refresh_matches_full_refresh(spark, warehouse, awkward_dir):
    sales = read_input(spark, awkward_dir, schemas.STORED_SALES)
    table = warehouse.table(schemas.MONTHLY_SUMMARY)
    summary.create_summary(
        warehouse, sales.filter("(year(created_at) = 2024) IS NOT TRUE")
    )
    summary.refresh_touched_groups(warehouse, sales, datetime(2024, 1, 1))
    incremental = table.read().toArrow()
    summary.refresh_summary(warehouse, sales)
    assert_same_rows(incremental, table.read())


def test_compaction_writes_fewer_sorted_files_and_is_idempotent(
    spark, warehouse, data_dir
):
    sales = read_input(spark, data_dir, schemas.STORED_SALES).selectExpr(
        "*", "IF(id % 50 = 0, NULL, 2023) AS annee"
    )
    table = warehouse.table(schemas.SALES_BY_YEAR)
    for batch in range(12):
        table.append(sales.filter(f"id div 50 % 12 = {batch}"))
    (before, after), (_, null_year_after) = compact_table(
        table, target_bytes=50_000
    ).values()
    assert (before.files, null_year_after.files) == (12, 1) and 1 < after.files <= 5
    assert_same_rows(table.read(), sales)

    files = sorted(Path(table.path).glob("*/*.parquet"))
    for sort_keys in (
        pq.ParquetFile(file).read(table.spec.sort_by).to_pylist() for file in files
    ):
        assert sort_keys == sorted(
            sort_keys,
            key=lambda row: [(value is not None, value) for value in row.values()],
        )
    compact_table(table, target_bytes=50_000)
    assert sorted(Path(table.path).glob("*/*.parquet")) == files


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert scratch.new_scratch_path(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.new_scratch_path(make_fake_cluster_session({}), "x")
