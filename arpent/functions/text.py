"""Normalization of French town and street names into matching keys."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.columns import ColumnOrName

# Common abbreviations of the street type, which is the first word of a street name.
STREET_TYPES = {
    "ALL": "ALLEE",
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BD": "BOULEVARD",
    "BLD": "BOULEVARD",
    "CH": "CHEMIN",
    "CHE": "CHEMIN",
    "CHEM": "CHEMIN",
    "CRS": "COURS",
    "FG": "FAUBOURG",
    "IMP": "IMPASSE",
    "LOT": "LOTISSEMENT",
    "PAS": "PASSAGE",
    "PL": "PLACE",
    "QU": "QUAI",
    "R": "RUE",
    "RES": "RESIDENCE",
    "RTE": "ROUTE",
    "SQ": "SQUARE",
}
# Accented French uppercase letters and their unaccented equivalents.
_ACCENTED = "ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜŸ"
_UNACCENTED = "AAACEEEEIIOOUUUY"


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC, which has no Spark built-in. This is a pandas UDF, so apply it to distinct values."""

    @F.pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return to_nfc(text)


def normalize_town_name(name: ColumnOrName = "nom_commune") -> Column:
    """NFC-normalize, lowercase and trim a town name. Accents and hyphens are preserved."""
    return F.trim(F.lower(normalize_nfc(name)))


def normalize_street_name(name: ColumnOrName = "adresse_nom_voie") -> Column:
    """Uppercase a street name, strip accents and punctuation, and expand street type and "Saint" abbreviations."""
    unaccented = F.regexp_replace(
        F.translate(F.upper(name), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    unaccented = F.regexp_replace(F.regexp_replace(unaccented, "Œ", "OE"), "Æ", "AE")
    cleaned = F.regexp_replace(
        F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " ")),
        r"\bST(E?)\b",
        "SAINT$1",
    )
    first_word = F.substring_index(cleaned, " ", 1)
    street_type_map = F.str_to_map(
        F.lit(",".join(f"{short}:{full}" for short, full in STREET_TYPES.items()))
    )
    street_type = F.coalesce(F.try_element_at(street_type_map, first_word), first_word)
    return F.concat(street_type, F.regexp_replace(cleaned, r"\A[^ ]*", ""))
