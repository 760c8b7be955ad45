"""French postal codes: five digits, of which the first two are the department."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.columns import ColumnOrName, as_column
from arpent.rules import PARIS, City


def normalize_postal_code(code: ColumnOrName = "code_postal") -> Column:
    """Normalize a code that was stored as a number: ``75008.0`` becomes ``75008`` and ``1450`` becomes ``01450``.

    Overlong codes are not truncated, because that would make ``750011`` look valid.
    """
    integer_part = F.substring_index(code, ".", 1)
    return F.lpad(integer_part, F.greatest(F.length(integer_part), F.lit(5)), "0")


def postal_code_to_int(code: ColumnOrName = "code_postal") -> Column:
    """Cast a normalized code to an integer; null unless it consists of one to nine ASCII digits."""
    return F.regexp_extract(code, r"\A[0-9]{1,9}\z", 0).try_cast("int")


def department(code: ColumnOrName = "code_postal") -> Column:
    """Return the first two characters of a code if both are ASCII digits, else null."""
    prefix = F.substring(code, 1, 2)
    return F.when(prefix.rlike("[0-9]{2}"), prefix)


def is_valid_postal_code(code: ColumnOrName = "code_postal") -> Column:
    """Check that a normalized code is exactly five ASCII digits and not all zeros."""
    return as_column(code).rlike(r"\A(?!00000)[0-9]{5}\z")


def is_in_city(code: ColumnOrName = "code_postal", city: City = PARIS) -> Column:
    """Check whether a normalized code exactly matches one of the city's district postal codes."""
    return as_column(code).isin(city.postal_codes)


def district_from_postal(
    code: ColumnOrName = "code_postal", city: City = PARIS
) -> Column:
    """Convert one of the city's postal codes to its district number."""
    return as_column(code).try_cast("int") - city.base_code


def postal_from_district(
    district: ColumnOrName = "arrondissement", city: City = PARIS
) -> Column:
    """Convert one of the city's district numbers to its five-digit postal code."""
    return F.lpad((as_column(district) + city.base_code).cast("string"), 5, "0")
