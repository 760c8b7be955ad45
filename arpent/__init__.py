"""Property-market analytics on Spark, from raw sale files to prices per square metre."""

from arpent.rules import DEFAULT_RULES, LYON, MARSEILLE, PARIS, City, Rules

__all__ = ["DEFAULT_RULES", "LYON", "MARSEILLE", "PARIS", "City", "Rules"]
