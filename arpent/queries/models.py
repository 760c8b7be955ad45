"""Price indices, valuations, forecasts and other models. Predictive models are evaluated on a time-based holdout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.models import regression, repeat_sales
from arpent.models.anomalies import score_sales
from arpent.models.forecast import backtest_forecast
from arpent.models.property_type import PropertyTypeModel, has_known_type
from arpent.models.segments import build_market_profiles, segment_markets
from arpent.models.valuation import ValuationModel
from arpent.operators.cleaning import (
    filter_dated_sales,
    filter_plausible_sales,
    filter_priced_sales,
    with_postal_code_and_dept,
)
from arpent.operators.sales import repeat_sale_pairs
from arpent.queries import REPORT_YEAR
from arpent.schemas import MUTATIONS, STORED_SALES
from arpent.scratch import new_scratch_path
from arpent.sources.inputs import read_input

_NEW_YEAR = date(REPORT_YEAR, 1, 1)
_MID_YEAR = date(REPORT_YEAR, 7, 1)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly price index from repeat sales of the same apartments."""
    return repeat_sales.fit_repeat_sales_index(
        repeat_sale_pairs(read_input(spark, data_dir, MUTATIONS))
    )


def hedonic_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress apartment prices on size and time for each department."""
    sales_df = with_postal_code_and_dept(
        filter_plausible_sales(read_input(spark, data_dir, MUTATIONS))
    )
    return regression.fit_hedonic_regression(sales_df, valued_on=_NEW_YEAR)


def market_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the breakpoint month in each department's price trend, with the annual growth before and after."""
    return regression.find_trend_breakpoints(
        filter_dated_sales(read_input(spark, data_dir, STORED_SALES))
    )


def flat_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a valuation model on apartments sold before the report year, then predict later sale prices."""
    sales_df = filter_plausible_sales(read_input(spark, data_dir, STORED_SALES))
    model_path = new_scratch_path(spark, "valuation-model")
    ValuationModel.train(sales_df, _NEW_YEAR).save(model_path)
    holdout_df = sales_df.filter(F.col("date_mutation") >= _NEW_YEAR)
    return (
        ValuationModel.load(spark, model_path)
        .estimate(holdout_df)
        .select("id", "valeur_fonciere", "prix_estime")
    )


def impute_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing types for built properties, and known types from the report year onward for validation."""
    built_df = read_input(spark, data_dir, STORED_SALES).filter(
        "surface_reelle_bati > 0"
    )
    is_holdout = F.col("date_mutation") >= _NEW_YEAR
    model = PropertyTypeModel.train(built_df.filter(~is_holdout))
    inference_df = built_df.filter(
        F.isnull("type_local") | (has_known_type() & is_holdout)
    )
    return model.predict(inference_df).select("id", "type_local", "type_predit")


def cluster_local_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes into six segments by price level, property size and sales activity."""
    return segment_markets(
        build_market_profiles(
            filter_priced_sales(read_input(spark, data_dir, STORED_SALES))
        )
    )


def forecast_postal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual median prices per postal code for the second half of the report year."""
    return backtest_forecast(
        filter_dated_sales(read_input(spark, data_dir, STORED_SALES)), _MID_YEAR
    ).drop("annee")


def score_suspicious_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per sale, with a reason for token prices, typos and implausible combinations."""
    return score_sales(read_input(spark, data_dir, MUTATIONS))
