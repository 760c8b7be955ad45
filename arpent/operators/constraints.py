"""Relational constraints that Parquet does not enforce: not-null, length, precision and uniqueness."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from arpent.functions.columns import exprs
from arpent.functions.numbers import GUARD_DECIMALS
from arpent.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate a table's constraints."""


class _Check(NamedTuple):
    rule: str
    column: str
    broken_when: str


def _to_decimal_sql(column: str, precision: int, scale: int) -> str:
    """Build a SQL decimal cast that rounds ties away from zero and returns null on NaN or overflow."""
    guarded = f"try_cast(`{column}` AS decimal(38, {GUARD_DECIMALS}))"
    return f"try_cast(round({guarded}, {scale}) AS decimal({precision}, {scale}))"


def _build_row_checks(spec: TableSpec) -> list[_Check]:
    checks = [
        _Check("not_null", column, f"`{column}` IS NULL") for column in spec.required
    ]
    for column, (length,) in spec.type_arguments("varchar").items():
        checks.append(_Check("length", column, f"length(`{column}`) > {length}"))
    for column, (precision, scale) in spec.type_arguments("decimal").items():
        # Short-circuit the much slower decimal cast for values well within range.
        near_limit = f"abs(nanvl(`{column}`, 0)) > {10 ** (precision - scale) // 2}"
        checks.append(
            _Check(
                "precision",
                column,
                f"{near_limit} AND {_to_decimal_sql(column, precision, scale)} IS NULL",
            )
        )
    return checks


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns and cast them to their declared types. Decimals are rounded, with NaN cast to null.

    A constraint violation fails the job that evaluates it; values are never truncated.
    """
    current_types = dict(df.dtypes)
    column_exprs = {
        column: f"CAST(`{column}` AS {spec.spark_type(column)})"
        for column in spec.columns
    }
    for column, (precision, scale) in spec.type_arguments("decimal").items():
        if current_types.get(column) != spec.columns[column]:
            column_exprs[column] = _to_decimal_sql(column, precision, scale)
    for rule, column, is_violated in _build_row_checks(spec):
        error_expr = f"raise_error('{spec.name}.{column} breaks its {rule} rule')"
        column_exprs[column] = (
            f"IF({is_violated}, {error_expr}, {column_exprs[column]})"
        )
    return df.selectExpr(
        *(f"{expr} AS `{column}`" for column, expr in column_exprs.items())
    )


def split_valid_invalid(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid by row-level constraints. Invalid rows list their violations in ``breach``."""
    checks = _build_row_checks(spec)
    is_invalid = " OR ".join(
        ["false", *(f"({check.broken_when}) IS TRUE" for check in checks)]
    )
    labels = ", ".join(
        f"IF({is_violated}, '{column}:{rule}', NULL)"
        for rule, column, is_violated in checks
    )
    invalid_df = df.filter(is_invalid).selectExpr(
        "*", f"concat_ws(',', array({labels})) AS breach"
    )
    return df.filter(f"NOT ({is_invalid})"), invalid_df


def count_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count constraint violations per ``rule`` and ``column_name`` in a single pass.

    The ``unique`` rule counts each key's rows beyond the first. As in SQL, keys containing a null are never duplicates.
    """
    constraints, counts_per_key = _count_violations_per_key(df, spec)
    if not constraints:
        raise ValueError(f"{spec.name} declares no constraints.")
    report_structs = ", ".join(
        f"named_struct('rule', '{rule}', 'column_name', '{column}', 'nb_violations', coalesce(sum(_{index}), 0))"
        for index, (rule, column) in enumerate(constraints)
    )
    return counts_per_key.selectExpr(f"array({report_structs}) AS report").selectExpr(
        "inline(report)"
    )


def require_valid(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError``, listing each violated constraint, if any row is invalid."""
    if spec.key or _build_row_checks(spec):
        validate_and_count(df, spec)


def validate_and_count(
    df: DataFrame, spec: TableSpec, group_by: Sequence[str] = ()
) -> list[Row]:
    """Validate like ``require_valid`` and, in the same pass, ``count`` rows grouped by low-cardinality key columns."""
    constraints, counts_per_key = _count_violations_per_key(df, spec)
    sum_exprs = (
        f"zeroifnull(sum({name})) AS {name}"
        for name in counts_per_key.columns[len(spec.key) :]
    )
    groups = counts_per_key.groupBy(*group_by).agg(*exprs(*sum_exprs)).collect()
    totals = (
        sum(group[f"_{index}"] for group in groups) for index in range(len(constraints))
    )
    if details := "; ".join(
        f"{rule}({column}): {total}"
        for (rule, column), total in zip(constraints, totals)
        if total
    ):
        raise ConstraintError(f"Rows refused by {spec.name}: {details}")
    return groups


def _count_violations_per_key(
    df: DataFrame, spec: TableSpec
) -> tuple[list[tuple[str, str]], DataFrame]:
    """Return the ``(rule, column)`` constraints and a DataFrame of counts per key.

    ``count`` is the row count, and ``_0``, ``_1``, ... are the violation counts in constraint order.
    """
    count_exprs = {
        (rule, column): f"count_if({is_violated})"
        for rule, column, is_violated in _build_row_checks(spec)
    }
    if spec.key:
        count_exprs["unique", ",".join(spec.key)] = (
            f"greatest(count({', '.join(spec.key)}) - 1, 0)"
        )
    aliased_exprs = (
        f"{expr} AS _{index}" for index, expr in enumerate(count_exprs.values())
    )
    return list(count_exprs), df.groupBy(*spec.key).agg(
        *exprs("count(*) AS count", *aliased_exprs)
    )
