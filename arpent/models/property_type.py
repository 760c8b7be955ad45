"""A naive Bayes classifier for the type of a built property.

Training only counts rows per feature value and class, so it takes a single pass and is deterministic on any cluster.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.columns import exprs
from arpent.operators.skew import join_lookup, materialize_lookup

PROPERTY_TYPES = ("Appartement", "Maison", "Local commercial")

# Categorical features encoded as strings. Bins are logarithmic, and missing values form their own category.
_FEATURES = {
    "layout": "format_string('%s/%s', IF(nombre_pieces_principales > 7, 7, nombre_pieces_principales),"
    " floor(3 * ln(surface_reelle_bati)))",
    "place": "code_postal",
    "price": "string(floor(2 * ln(try_divide(double(valeur_fonciere), surface_reelle_bati))))",
}
# Smoothing pseudo-count per category, distributed by class prior, to limit the influence of rare categories.
_PRIOR_ROWS = 2


def has_known_type() -> Column:
    return F.col("type_local").isin(*PROPERTY_TYPES)


@dataclass(frozen=True)
class PropertyTypeModel:
    """Priors of the observed classes (``shares``) and their log-likelihood ratios per feature value (``evidence``)."""

    shares: dict[str, float]
    evidence: DataFrame

    @classmethod
    def train(cls, properties_df: DataFrame) -> Self:
        """Train on the rows with a known property type."""
        features_sql = ", ".join(
            f"'{feature}', {expression}" for feature, expression in _FEATURES.items()
        )
        class_count_exprs = (
            f"count_if(type_local = '{label}') AS `{label}`" for label in PROPERTY_TYPES
        )
        counts_df = materialize_lookup(
            properties_df.filter(has_known_type())
            .selectExpr(
                "type_local",
                f"stack({len(_FEATURES)}, {features_sql}) AS (trait, category)",
            )
            .groupBy("trait", "category")
            .agg(*exprs("count(*) AS size", *class_count_exprs))
        )
        total_count, *class_counts = (
            counts_df.groupBy().sum("size", *PROPERTY_TYPES).first()
        )
        priors = {
            label: count / total_count
            for label, count in zip(PROPERTY_TYPES, class_counts)
            if count
        }
        log_ratio_exprs = (
            f"ln((`{label}` / {prior}D + {_PRIOR_ROWS}) / (size + {_PRIOR_ROWS}))"
            for label, prior in priors.items()
        )
        return cls(
            priors,
            counts_df.selectExpr(
                "trait", "category", f"array({', '.join(log_ratio_exprs)}) AS evidence"
            ),
        )

    def predict(self, properties_df: DataFrame) -> DataFrame:
        """Add the most likely property type as ``type_predit``. Return no rows if the training set was empty."""
        if not self.shares:
            return properties_df.selectExpr("*", "string(NULL) AS type_predit").filter(
                "false"
            )
        features_df = properties_df.selectExpr(
            "*",
            *(
                f"{expression} AS _{feature}"
                for feature, expression in _FEATURES.items()
            ),
        )
        for feature in _FEATURES:
            evidence_df = self.evidence.filter(f"trait = '{feature}'")
            lookup_df = evidence_df.selectExpr(
                f"category AS _{feature}", f"evidence AS _{feature}_evidence"
            )
            features_df = join_lookup(features_df, lookup_df, [f"_{feature}"])

        def build_score_sql(class_index: int, prior: float) -> str:
            evidence_terms = (
                f"coalesce(_{feature}_evidence[{class_index}], 0)"
                for feature in _FEATURES
            )
            return " + ".join([f"{math.log(prior)}D", *evidence_terms])

        candidates_sql = ", ".join(
            f"struct({build_score_sql(class_index, prior)} AS score, '{label}' AS kind)"
            for class_index, (label, prior) in enumerate(self.shares.items())
        )
        return features_df.selectExpr(
            *properties_df.columns,
            f"array_max(array({candidates_sql})).kind AS type_predit",
        )
