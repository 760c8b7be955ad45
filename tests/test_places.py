import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arpent.functions.geo import to_cartesian_m
from arpent.operators import neighbours
from arpent.operators.maps import smooth_grid
from arpent.operators.streets import match_streets
from arpent.queries import places, places_sql
from arpent.queries.common_sql import with_department
from arpent.schemas import MUTATIONS
from tests.support import (
    assert_same_rows,
    make_apartment_sale,
    make_df,
    run_sql,
    to_sorted_tuples,
    write_input,
)


def test_nearest_buildings_handles_dense_clusters_antimeridian_and_pole(
    spark, tmp_path
):
    rng = random.Random(4)
    positions = [
        *(
            (2.35 + rng.gauss(0, 10**-exponent), 48.85 + rng.gauss(0, 10**-exponent))
            for exponent in [2, 3, 5, 7, 9] * 150
        ),
        *[(2.35, 48.85)] * 200,
        *((5 + step * 0.001, 0.0) for step in range(20)),
        *((rng.choice([-1, 1]) * (180 - rng.random() / 200), 10) for _ in range(30)),
        *((rng.uniform(-180, 180), 90 - rng.random() / 100) for _ in range(30)),
        (100, -40),
    ]
    rng.shuffle(positions)
    rows = [
        make_apartment_sale(id_parcelle=f"p{i}", longitude=x, latitude=y)
        for i, (x, y) in enumerate(positions)
    ]
    write_input(tmp_path, MUTATIONS, rows)
    expected = run_sql(tmp_path, places_sql.NEAREST_SOLD_BUILDINGS)
    assert_same_rows(places.nearest_sold_buildings(spark, str(tmp_path)), expected)


def test_neighbour_search_avoids_all_pairs_comparison_in_dense_area(spark):
    num_points = 20_000
    within_100_m = spark.range(num_points).selectExpr(
        "string(id) AS id_parcelle",
        "2.35 + rand(1) / 1000 AS longitude",
        "48.85 + rand(99) / 1000 AS latitude",
    )
    points = neighbours._with_search_radius(
        within_100_m.withColumns({**to_cartesian_m(), "seat": F.lit(1)}), 5, 500
    )
    assert neighbours._candidates(points).count() < 20 * num_points


def solve_with_numpy(cells: list[tuple]) -> list[float]:
    positions = np.array([(x, y) for x, y, _, _ in cells])
    sale_counts, medians = np.array([(n, median) for _, _, n, median in cells]).T
    adjacency = np.abs(positions[:, None] - positions[None]).max(axis=2) == 1
    return np.linalg.solve(
        np.diag(sale_counts + adjacency.sum(axis=1)) - adjacency, sale_counts * medians
    ).tolist()


@pytest.mark.parametrize("margin", [128, 12], ids=["one pass", "several passes"])
def test_tiled_smoothing_matches_global_solution(margin):
    rng = random.Random(5)
    # Smoothing propagates furthest through single-sale cells. The road spans four tiles and the town straddles a tile corner.
    road = [(x, y) for x in range(-300, 300) for y in (40, 41)]
    town = [(x, y) for x in range(-12, 12) for y in range(-12, 12)]
    cells = sorted(
        (x, y, 1, rng.lognormvariate(8, 2)) for x, y in [*road, *town, (5000, 5000)]
    )
    grid = make_df(
        "cell_x int, cell_y int, nb_transactions bigint, prix_m2_median double", cells
    )
    smoothed = smooth_grid(grid, margin=margin)
    assert [row[-1] for row in to_sorted_tuples(smoothed)] == pytest.approx(
        solve_with_numpy(cells), rel=1e-11
    )


def test_smooth_price_map_matches_numpy_on_sample_data(spark, data_dir):
    sql = f"SELECT cell_x, cell_y, count(*), median(prix_m2) FROM {places_sql.GRIDDED_FLATS} GROUP BY ALL"
    cells = to_sorted_tuples(run_sql(data_dir, sql))
    expected = [(*cell, price) for cell, price in zip(cells, solve_with_numpy(cells))]
    np.testing.assert_allclose(
        to_sorted_tuples(places.smooth_price_map(spark, data_dir)), expected, rtol=1e-11
    )


def test_parcel_groups_match_naive_connected_components(spark, any_data_dir):
    sql = "SELECT list(id_parcelle) FROM mutations WHERE id_parcelle NOT NULL GROUP BY id_mutation"
    sales = to_sorted_tuples(run_sql(any_data_dir, sql))
    group_by_parcel = {}
    for (parcels,) in sales:
        merged = set(parcels).union(
            *(group_by_parcel.get(parcel, ()) for parcel in parcels)
        )
        group_by_parcel.update(dict.fromkeys(merged, merged))
    sale_counts = Counter(min(group_by_parcel[parcels[0]]) for (parcels,) in sales)
    expected = [
        (parcel, min(group), len(group), sale_counts[min(group)])
        for parcel, group in group_by_parcel.items()
    ]
    assert to_sorted_tuples(places.linked_parcel_groups(spark, any_data_dir)) == sorted(
        expected
    )


def test_street_matching_merges_variants_and_typos_but_not_distinct_streets():
    # Synthetic street names with deliberate typos: (spelling, parcel, sale count).
    long_name = "LIEU-DIT " + "LES TROIS CHENES " * 300
    spellings = [
        ("AVENUE DES PRÉS", "a", 30),
        ("AV DES PRES", "b", 2),
        ("Avenue des Prés", None, 1),
        ("AVENUE DES PRS", "c", 1),
        ("AVENUE DSE PRÉS", "a", 4),
        ("AVENUE DES GRÉS", "d", 1),
        ("RUE BASSE", "a", 1),
        ("RUE DU 8 MAI", "e", 1),
        ("RUE DU 18 MAI", "e", 30),
        (long_name + "NORD", "f", 2),
        (long_name + "NORT", "f", 1),
        (long_name + "OUEST", "f", 1),
        ("", "g", 1),
        (None, "g", 1),
    ]
    rows = [
        make_apartment_sale(adresse_nom_voie=name, id_parcelle=parcel)
        for name, parcel, sale_count in spellings
        for _ in range(sale_count)
    ]
    rows.append(
        make_apartment_sale(adresse_nom_voie="AVENUE DES PRS", code_postal="1450")
    )
    matched = match_streets(
        make_df(MUTATIONS, [{**row, "id_mutation": i} for i, row in enumerate(rows)])
    )
    assert to_sorted_tuples(
        matched.filter("match_kind != 'canonical'"),
        "adresse_nom_voie",
        "voie_canonique",
        "match_kind",
    ) == [
        ("AV DES PRES", "AVENUE DES PRÉS", "variant"),
        ("AVENUE DES PRS", "AVENUE DES PRÉS", "typo"),
        ("AVENUE DSE PRÉS", "AVENUE DES PRÉS", "typo"),
        ("Avenue des Prés", "AVENUE DES PRÉS", "variant"),
        (long_name + "NORT", long_name + "NORD", "typo"),
    ]
    assert matched.count() == len(spellings)


def test_every_sample_spelling_maps_to_one_canonical_name(spark, data_dir):
    matched = places.match_street_spellings(spark, data_dir).toArrow()
    spellings_sql = f"""
        SELECT code_postal, adresse_nom_voie, count(*) AS nb_lignes FROM {with_department("mutations")}
        WHERE code_postal NOT NULL AND adresse_nom_voie NOT NULL GROUP BY ALL"""
    assert_same_rows(
        matched.select(["code_postal", "adresse_nom_voie", "nb_lignes"]),
        run_sql(data_dir, spellings_sql),
    )
    rows_by_street = defaultdict(list)
    for row in matched.to_pylist():
        rows_by_street[row["code_postal"], row["voie_canonique"]].append(row)
    for (_, canonical_name), rows in rows_by_street.items():
        assert [
            row["adresse_nom_voie"] for row in rows if row["match_kind"] == "canonical"
        ] == [canonical_name]
        assert {row["nb_lignes_voie"] for row in rows} == {
            sum(row["nb_lignes"] for row in rows)
        }
