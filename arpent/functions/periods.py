"""Helpers for year-month periods and audit timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.columns import ColumnOrName, as_column


def year_and_month(date: ColumnOrName = "date_mutation") -> dict[str, Column]:
    """Extract ``annee`` and ``mois`` from a date, for use with ``withColumns``."""
    return {"annee": F.year(date), "mois": F.month(date)}


def month_number(year: ColumnOrName = "annee", month: ColumnOrName = "mois") -> Column:
    """Count months since January of year 0, so that consecutive months differ by one across year boundaries."""
    return as_column(year) * 12 + as_column(month) - 1


def split_month_number(number: ColumnOrName) -> dict[str, Column]:
    """Split a month number into ``annee`` and ``mois``, for use with ``withColumns``."""
    number = as_column(number)
    return {"annee": F.floor(number / 12).cast("int"), "mois": F.pmod(number, 12) + 1}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def audit_timestamp(timestamp: datetime | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal, defaulting to now, so that retried tasks write the same value."""
    return F.lit((timestamp or utc_now()).isoformat()).cast("timestamp_ntz")
