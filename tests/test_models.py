"""Models with no exact expected output: they must beat a simple baseline on held-out sales, without data leakage."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arpent.models.anomalies import score_sales
from arpent.models.property_type import PROPERTY_TYPES
from arpent.models.segments import segment_markets
from arpent.queries import models
from arpent.queries.common_sql import DATED_SALES, IS_FLAT, PRICED_SALES
from arpent.schemas import MUTATIONS, STORED_SALES
from arpent.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_apartment_sale,
    make_df,
    run_sql,
    to_sorted_tuples,
    write_input,
)

PROFILE_COLUMNS = ["prix_m2_median", "surface_mediane", "nb_transactions"]


def median_relative_error(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted / actual - 1).abs().median()


def write_modified_copy(
    data_dir: str, output_dir, column: str, value: str, condition: str
) -> str:
    sql = f"SELECT * REPLACE (CASE WHEN {condition} THEN {value} ELSE {column} END AS {column}) FROM stored_sales"
    pq.write_table(
        run_sql(data_dir, f"{sql} ORDER BY hash(id)"),
        output_dir / "stored_sales.parquet",
    )
    return str(output_dir)


def compute_valuation_and_baseline_errors(spark, data_dir: str) -> tuple[float, float]:
    sql = f"SELECT id, left(code_postal, 2) AS area_code, prix_m2, annee FROM {PRICED_SALES} WHERE {IS_FLAT}"
    flats = run_sql(data_dir, sql).to_pandas()
    training = flats[flats.annee < 2023]
    holdout = flats[flats.annee >= 2023]
    assert len(training) >= 1000
    baseline = holdout.area_code.map(
        training.groupby("area_code").prix_m2.median()
    ).fillna(training.prix_m2.median())

    predictions = models.flat_valuation_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(predictions.id) == sorted(holdout.id)
    return median_relative_error(
        predictions.prix_estime, predictions.valeur_fonciere.astype(float)
    ), median_relative_error(baseline, holdout.prix_m2)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_valuation_beats_department_median_baseline(spark, data_root, scale):
    model_error, baseline_error = compute_valuation_and_baseline_errors(
        spark, str(data_root / scale)
    )
    assert model_error < baseline_error - 1e-12


@pytest.mark.parametrize("part", [2, 9, 13, 17])
def test_valuation_on_small_training_set_is_no_worse_than_baseline(
    spark, data_root, tmp_path, part
):
    sales = run_sql(data_root / "sf0.1", f"FROM stored_sales WHERE id % 20 = {part}")
    pq.write_table(sales, tmp_path / "stored_sales.parquet")
    model_error, baseline_error = compute_valuation_and_baseline_errors(
        spark, str(tmp_path)
    )
    assert model_error <= baseline_error + 1e-12


def test_valuation_has_no_target_leakage(spark, awkward_dir, tmp_path):
    holdout_filter = f"{IS_FLAT} AND year(date_mutation) >= 2023"
    modified_dir = write_modified_copy(
        awkward_dir, tmp_path, "valeur_fonciere", "20000", holdout_filter
    )
    estimates = to_sorted_tuples(
        models.flat_valuation_model(spark, awkward_dir), "id", "prix_estime"
    )
    assert estimates == to_sorted_tuples(
        models.flat_valuation_model(spark, modified_dir), "id", "prix_estime"
    )
    assert estimates and all(0 < estimate < math.inf for _, estimate in estimates)


def test_models_need_at_least_one_training_row_to_predict(spark, tmp_path):
    holdout_rows = [
        make_apartment_sale(id=2, code_postal=None, nombre_pieces_principales=None),
        make_apartment_sale(id=3, code_postal="99999"),
    ]
    write_input(tmp_path, STORED_SALES, holdout_rows)
    assert models.flat_valuation_model(spark, str(tmp_path)).isEmpty()
    assert models.impute_property_type(spark, str(tmp_path)).isEmpty()

    write_input(
        tmp_path,
        STORED_SALES,
        [make_apartment_sale(id=1, date_mutation=date(2020, 1, 1)), *holdout_rows],
    )
    estimates = to_sorted_tuples(
        models.flat_valuation_model(spark, str(tmp_path)), "prix_estime"
    )
    assert estimates == [(pytest.approx(500_000, rel=0.01),)] * 2
    assert (
        to_sorted_tuples(
            models.impute_property_type(spark, str(tmp_path)), "type_predit"
        )
        == [("Appartement",)] * 2
    )


def test_type_prediction_halves_error_of_always_apartment_baseline(spark, data_dir):
    predictions = models.impute_property_type(spark, data_dir).toArrow().to_pandas()
    holdout = predictions.dropna(subset="type_local")
    assert len(holdout) < len(predictions)
    assert (holdout.type_predit != holdout.type_local).sum() <= (
        holdout.type_local != "Appartement"
    ).sum() / 2


def test_type_prediction_has_no_target_leakage(spark, awkward_dir, tmp_path):
    holdout_filter = f"type_local IN {PROPERTY_TYPES} AND year(date_mutation) >= 2023"
    modified_dir = write_modified_copy(
        awkward_dir, tmp_path, "type_local", "'Maison'", holdout_filter
    )
    predictions = to_sorted_tuples(
        models.impute_property_type(spark, awkward_dir), "id", "type_predit"
    )
    assert predictions == to_sorted_tuples(
        models.impute_property_type(spark, modified_dir), "id", "type_predit"
    )
    expected_ids_sql = f"SELECT id FROM stored_sales WHERE surface_reelle_bati > 0 AND (type_local IS NULL OR {holdout_filter})"
    assert [
        (sale_id,) for sale_id, label in predictions if label in PROPERTY_TYPES
    ] == to_sorted_tuples(run_sql(awkward_dir, expected_ids_sql))


def test_forecasts_beat_naive_baseline(spark, data_root):
    forecasts = (
        models.forecast_postal_prices(spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    assert len(forecasts) > 1000
    observed = forecasts.prix_observe
    assert median_relative_error(
        forecasts.prix_prevu, observed
    ) < 0.9 * median_relative_error(forecasts.prix_naif, observed)


def test_forecasts_cover_all_known_postal_codes_without_lookahead(
    spark, awkward_dir, tmp_path
):
    forecasts = models.forecast_postal_prices(spark, awkward_dir).toArrow()
    expected_sql = f"""
        WITH monthly AS (
            SELECT code_postal, t - 2023 * 12 + 1 AS mois, median(prix_m2) AS price FROM {DATED_SALES} GROUP BY ALL),
        known AS (SELECT code_postal, arg_max(price, mois) AS prix_naif FROM monthly WHERE mois < 7 GROUP BY ALL)
        SELECT * RENAME (price AS prix_observe)
        FROM (SELECT *, unnest(range(7, 13)) AS mois FROM known) LEFT JOIN monthly USING (code_postal, mois)"""
    assert_same_rows(
        forecasts.drop_columns("prix_prevu"), run_sql(awkward_dir, expected_sql)
    )

    modified_dir = write_modified_copy(
        awkward_dir, tmp_path, "valeur_fonciere", "1", "date_mutation >= '2023-07-01'"
    )
    columns = ("code_postal", "mois", "prix_prevu")
    assert to_sorted_tuples(forecasts, *columns) == to_sorted_tuples(
        models.forecast_postal_prices(spark, modified_dir), *columns
    )
    assert all(
        0 < forecast < math.inf for forecast in forecasts["prix_prevu"].to_pylist()
    )


def test_clustering_converges_and_is_deterministic(spark, any_data_dir):
    clustered = models.cluster_local_markets(spark, any_data_dir).toArrow()
    profiles_sql = f"""
        SELECT code_postal, count(*) AS nb_transactions, median(prix_m2) AS prix_m2_median,
            median(surface_reelle_bati::DOUBLE) AS surface_mediane
        FROM {PRICED_SALES} WHERE code_postal NOT NULL GROUP BY ALL"""
    assert_same_rows(
        clustered.drop_columns("segment"), run_sql(any_data_dir, profiles_sql)
    )
    assert_same_rows(clustered, models.cluster_local_markets(spark, any_data_dir))
    assert_converged(clustered.to_pandas())


def test_clustering_converges_from_poor_initialization():
    rng = random.Random(4)
    rows = [
        (str(code), rng.lognormvariate(8, 1), rng.uniform(20, 200), rng.randint(1, 99))
        for code in range(150)
    ]
    profiles_df = make_df(
        "code_postal string, prix_m2_median double, surface_mediane double, nb_transactions long",
        rows,
    )
    assert_converged(segment_markets(profiles_df, first_steps=0).toPandas())


def assert_converged(clustered: pd.DataFrame) -> None:
    log_features = np.log(clustered[PROFILE_COLUMNS])
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(clustered.segment).mean()
    nearest_segment = (
        np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy()[None], axis=2
        ).argmin(axis=1)
        + 1
    )
    assert centroids.index.tolist() == [1, 2, 3, 4, 5, 6]
    assert centroids.prix_m2_median.is_monotonic_increasing
    assert (nearest_segment == clustered.segment).mean() >= 0.99


@pytest.mark.parametrize(
    "prices", [[5], [5, 5], [1, 2, 2, 9], [1] * 500 + [2, 3, 4, 5, 1e9]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_profile(prices):
    schema = "code_postal string, prix_m2_median double, surface_mediane double, nb_transactions bigint"
    clustered_df = segment_markets(
        make_df(
            schema, [(str(code), price, 50, 3) for code, price in enumerate(prices)]
        )
    )
    assert set(to_sorted_tuples(clustered_df, "segment", "prix_m2_median")) == set(
        enumerate(sorted(set(prices)), start=1)
    )


def test_injected_anomalies_get_highest_scores_and_expected_reasons():
    rng = random.Random(6)

    def make_normal_sale(sale_id: int) -> dict:
        rooms, (code, price_per_m2) = rng.randint(1, 4), rng.choice(
            [("75001", 10_000), ("23000", 1_000)]
        )
        area = round(rooms * 24 * rng.lognormvariate(0, 0.12))
        price = area * price_per_m2 * rng.uniform(0.8, 1.25)
        sale = {
            "valeur_fonciere": price,
            "surface_reelle_bati": area,
            "nombre_pieces_principales": rooms,
        }
        return make_apartment_sale(id_mutation=sale_id, code_postal=code, **sale)

    # Synthetic, deliberately corrupted sales, keyed by the expected reason.
    anomalies = {
        "token_price": [make_apartment_sale(valeur_fonciere=1)],
        "slipped_digit": [make_apartment_sale(valeur_fonciere=50_000)],
        "price_too_high": [
            make_apartment_sale(code_postal="23000", valeur_fonciere=5_000_000)
        ],
        "implausible_area": [
            make_apartment_sale(
                surface_reelle_bati=5000, nombre_pieces_principales=None
            )
        ],
        "area_and_rooms_disagree": [make_apartment_sale(nombre_pieces_principales=22)],
        "contradictory_rows": [
            make_apartment_sale(),
            make_apartment_sale(surface_reelle_bati=None, valeur_fonciere=490_000),
        ],
    }
    benign_cases = [
        [make_apartment_sale(code_postal="23000", valeur_fonciere=50_000)],
        [
            make_apartment_sale(lot_numero=str(lot), valeur_fonciere=20 * 500_000)
            for lot in range(20)
        ],
        [make_apartment_sale()] * 9,
        [make_apartment_sale(valeur_fonciere=math.nan, surface_reelle_bati=math.inf)],
        [{"snapshot_year": 2023}],
    ]
    indexed_cases = enumerate([*anomalies.values(), *benign_cases])
    rows = [
        {**row, "id_mutation": sale_id}
        for sale_id, sale in indexed_cases
        for row in sale
    ]
    rows += map(make_normal_sale, range(100, 700))
    scored = to_sorted_tuples(
        score_sales(make_df(MUTATIONS, rows)), "id_mutation", "reason", "score"
    )

    assert [reason for _, reason, _ in scored] == [
        *anomalies,
        *[None] * (len(benign_cases) + 600),
    ]
    assert min(score for _, reason, score in scored if reason) > max(
        score for _, reason, score in scored if not reason
    )


def test_every_sale_gets_one_finite_score(spark, awkward_dir):
    scores = to_sorted_tuples(
        models.score_suspicious_sales(spark, awkward_dir), "id_mutation", "score"
    )
    expected_ids = to_sorted_tuples(
        run_sql(awkward_dir, "SELECT DISTINCT id_mutation FROM mutations")
    )
    assert [
        (sale_id,) for sale_id, score in scores if 0 <= score < math.inf
    ] == expected_ids


def test_detects_tenfold_price_errors_injected_into_sample_sales(spark, data_dir):
    # Every fiftieth sale is deliberately corrupted for the test.
    corrupted_df = read_input(spark, data_dir, MUTATIONS).withColumn(
        "valeur_fonciere", F.expr("valeur_fonciere * IF(id_mutation % 50 = 0, 10, 1)")
    )
    scored = (
        score_sales(corrupted_df)
        .where("kind != 'unbuilt' AND valeur_fonciere > 0")
        .toArrow()
        .to_pandas()
    )
    is_flagged = scored.reason.notna()
    is_corrupted = scored.id_mutation % 50 == 0
    assert is_flagged[is_corrupted].mean() > 0.9
    assert is_flagged[~is_corrupted].mean() < 0.1
