"""A valuation model for flats based on local price level, a size discount and the latest year's market shift.

The detailed model can overfit small datasets. Training therefore holds out the last year for validation, and falls
back to a baseline of department medians unless the detailed model performs significantly better.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.postal import department
from arpent.models.levels import fit_location_levels, with_location_level
from arpent.models.regression import fit_plane
from arpent.operators.quantiles import aggregate_with_quantiles
from arpent.scratch import materialize

_LOG_AREA_RATIO_SQL = "ln(double(surface_reelle_bati) / 50)"
# Outliers relative to the local price level are mostly block sales or typos, and would bias the fit.
_INLIER_CONDITION = "abs(log_price - level) < ln(1.5)"
_YEAR = timedelta(days=365)
# The detailed model's validation win rate against the baseline must exceed 50% by this many standard errors.
# Below the minimum validation size, a year's median error is so noisy that even the better model often loses.
_SIGNIFICANCE_THRESHOLD = 3
_MIN_VALIDATION_SALES = 500


class Hyperparameters(NamedTuple):
    """The quantile used as a location's price level, and the department prior's weight in equivalent sales."""

    fraction: float
    department_weight: float


# Rows that carry the total price of several flats bias the median upward, so the grid includes a lower quantile.
_PARAM_GRID = [Hyperparameters(*values) for values in product((1 / 3, 1 / 2), (1, 5))]


@dataclass(frozen=True)
class ValuationModel:
    """Price model of the form ``price / area = location level * (area / 50) ** size_slope``.

    The level is looked up by postal code, then by ``dept`` (its first two characters), and finally falls back to
    the global row where both are null.
    """

    levels: DataFrame
    size_slope: float

    @classmethod
    def train(cls, sales: DataFrame, cutoff: date) -> Self:
        """Train on ``filter_plausible_sales`` output, using only rows before ``cutoff`` for both tuning and fitting."""
        history = sales.filter(F.col("date_mutation") < cutoff)
        history = materialize(
            history.select(
                "date_mutation", "code_postal", "surface_reelle_bati", "prix_m2"
            )
        )
        params = cls._choose_settings(history, cutoff - _YEAR)
        return cls._detailed(history, cutoff, params) if params else cls._plain(history)

    def save(self, path: str) -> None:
        """Write the model to a new directory as a single Parquet table."""
        self.levels.withColumn("size_slope", F.lit(self.size_slope)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model_df = spark.read.schema(
            "dept string, code_postal string, level double, size_slope double"
        ).parquet(path)
        first_row = model_df.first()
        return cls(
            model_df.drop("size_slope"), first_row.size_slope if first_row else 0.0
        )

    def estimate(self, sales: DataFrame) -> DataFrame:
        """Add ``prix_estime``, predicted from postal code and area only. A model trained on no data returns no rows."""
        (global_level,) = (
            self.levels.filter("dept IS NULL AND code_postal IS NULL")
            .agg(F.max("level"))
            .first()
        )
        joined = with_location_level(
            sales.withColumn("dept", F.left("code_postal", F.lit(2))),
            self.levels,
            "level",
        )
        adjusted_area = F.expr(
            f"double(surface_reelle_bati) * exp({self.size_slope}D * {_LOG_AREA_RATIO_SQL})"
        )
        predictions = joined.select(
            *sales.columns,
            (F.coalesce("level", F.lit(global_level)) * adjusted_area).alias(
                "prix_estime"
            ),
        )
        return predictions.filter("prix_estime IS NOT NULL")

    @classmethod
    def _choose_settings(
        cls, sales: DataFrame, split_date: date
    ) -> Hyperparameters | None:
        """Grid-search hyperparameters, training before ``split_date`` and validating on the remaining sales.

        Returns ``None`` if the validation set is too small or no candidate significantly beats the baseline.
        """
        is_train = F.col("date_mutation") < split_date
        train_df, validation_df = sales.filter(is_train), sales.filter(~is_train)
        if (sample_size := validation_df.count()) < _MIN_VALIDATION_SALES:
            return None
        validation_df = (
            cls._plain(train_df)
            .estimate(validation_df)
            .withColumnRenamed("prix_estime", "plain")
        )
        validation_df = materialize(
            validation_df.withColumn("paid", F.expr("prix_m2 * surface_reelle_bati"))
        )
        beats_baseline = "abs(prix_estime - paid) < abs(plain - paid)"
        wins = {
            params: cls._detailed(train_df, split_date, params)
            .estimate(validation_df)
            .filter(beats_baseline)
            .count()
            for params in _PARAM_GRID
        }
        best = max(wins, key=wins.__getitem__)
        return (
            best
            if 2 * wins[best] - sample_size
            > _SIGNIFICANCE_THRESHOLD * math.sqrt(sample_size)
            else None
        )

    @classmethod
    def _plain(cls, sales: DataFrame) -> Self:
        exploded = sales.selectExpr(
            "prix_m2",
            "explode(array_distinct(array(left(code_postal, 2), NULL))) AS dept",
        )
        medians = aggregate_with_quantiles(
            exploded, ["dept"], "prix_m2", {"level": 0.5}
        )
        return cls(
            materialize(
                medians.selectExpr("dept", "string(NULL) AS code_postal", "level")
            ),
            size_slope=0.0,
        )

    @classmethod
    def _detailed(cls, sales: DataFrame, cutoff: date, params: Hyperparameters) -> Self:
        train_df = sales.withColumns(
            {"dept": department(), "log_price": F.ln("prix_m2")}
        )
        levels = fit_location_levels(train_df, "log_price", **params._asdict())
        inliers = with_location_level(train_df, levels, "level").filter(
            _INLIER_CONDITION
        )
        is_older = f"double(date_mutation < DATE '{cutoff - _YEAR}')"
        fit = fit_plane(
            inliers, [], y="log_price - level", u=_LOG_AREA_RATIO_SQL, v=is_older
        ).first()
        # Round to remove floating-point noise from summation order; clip to keep small-sample fits finite.
        coefs = (fit.intercept, fit.slope_u) if fit else (0.0, 0.0)
        market_shift, size_slope = (
            round(max(-1.0, min(coef, 1.0)), 6) for coef in coefs
        )
        return cls(
            levels.withColumn("level", F.exp(F.col("level") + market_shift)), size_slope
        )
