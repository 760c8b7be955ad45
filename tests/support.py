"""Shared test helpers for building small tables, running DuckDB queries and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.schemas import TableSpec

# A raw row that passes every cleaning rule, at 10,000 euros per m².
DEFAULT_APARTMENT_SALE = {
    "id_mutation": 1,
    "snapshot_year": 2023,
    "date_mutation": date(2023, 1, 10),
    "nature_mutation": "Vente",
    "valeur_fonciere": 500_000,
    "code_postal": "75001",
    "nom_commune": "Paris",
    "type_local": "Appartement",
    "surface_reelle_bati": 50,
    "nombre_pieces_principales": 2,
}


def make_apartment_sale(**overrides: object) -> dict:
    return {**DEFAULT_APARTMENT_SALE, **overrides}


def make_arrow_table(
    schema: TableSpec | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings. In mappings, missing columns are null and extra keys are ignored."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    )
    rows = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]

    def get_column_values(field: pa.Field) -> list:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_decimal(field.type):
            return [None if value is None else Decimal(str(value)) for value in values]
        return values

    return pa.table(
        [get_column_values(field) for field in arrow_schema], schema=arrow_schema
    )


def make_df(schema: TableSpec | str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    ddl = schema if isinstance(schema, str) else schema.ddl
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(ddl)
    )


def write_input(
    data_dir: Path, spec: TableSpec, rows: Iterable[Mapping | tuple]
) -> None:
    pq.write_table(make_arrow_table(spec, rows), data_dir / f"{spec.name}.parquet")


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares non-float values first, so rounding errors cannot reorder distinct rows."""
    exact_keys = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples of the given columns (all by default), sorted with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows, including duplicates, match in any order. Only floats use a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    columns = actual.column_names
    assert sorted(columns) == sorted(
        expected.column_names
    ), f"{columns} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *columns), to_sorted_tuples(expected, *columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{dict(zip(columns, actual_row))} != {dict(zip(columns, expected_row))}"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def records_read() -> Iterator[SimpleNamespace]:
    """Collect metrics for the Spark jobs run inside the ``with`` block.

    On exit, the yielded object holds ``jobs`` (the job count), ``records`` (records read from files) and
    ``moved_bytes`` (the sum of shuffle write, disk spill and output bytes).
    """
    sc = SparkSession.active().sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    metrics.jobs, metrics.records = len(job_ids), sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )
    attempts = map(store.lastStageAttempt, stage_ids)
    metrics.moved_bytes = sum(
        attempt.shuffleWriteBytes() + attempt.diskBytesSpilled() + attempt.outputBytes()
        for attempt in attempts
    )
