"""Parcel register tests on inputs too large to sort in a single task."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.operators.parcels import parcel_register
from arpent.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.support import get_final_plan, to_sorted_tuples


def sales(spark: SparkSession, row_count: int, parcel_id_expr: str) -> DataFrame:
    """Generate two rows per sale. Only the first ten rows have a street name, and every fourth has a null lot number."""
    return spark.range(row_count, numPartitions=1).selectExpr(
        f"string({parcel_id_expr}) AS id_parcelle",
        "id div 2 AS id_mutation",
        "DATE '2023-01-10' AS date_mutation",
        "double(id) AS valeur_fonciere",
        "nullif(string(id % 4), '0') AS lot_numero",
        "IF(id < 10, 'RUE ' || id, NULL) AS adresse_nom_voie",
        "int(id) AS adresse_numero",
        *(
            f"double(NULL) AS {name}"
            for name in ("longitude", "latitude", "surface_terrain")
        ),
    )


@pytest.mark.parametrize("count", [5000, 20_000])
def test_partitions_scale_with_input_without_row_expansion(spark, configure, count):
    configure(MAX_GROUP_ROWS_SETTING, 500)
    register_df = parcel_register(sales(spark, count, "id div 4"))
    rows_per_partition = [
        row_count
        for _, row_count in to_sorted_tuples(
            register_df.groupBy(F.spark_partition_id()).sum("nb_lignes")
        )
    ]
    assert sum(rows_per_partition) == count and max(rows_per_partition) < 750
    assert "Expand" not in get_final_plan(register_df)


def test_skewed_parcel_is_aggregated_correctly(spark, any_group_size):
    register_df = parcel_register(
        sales(
            spark, 43, "CASE WHEN id < 40 THEN 'crowded' WHEN id < 42 THEN 'small' END"
        )
    )
    columns = "id_parcelle nb_lignes nb_mutations nb_lots last_mutation valeur_fonciere adresse_nom_voie adresse_numero"
    assert to_sorted_tuples(register_df, *columns.split()) == [
        ("crowded", 40, 20, 3, 19, 39.0, "RUE 9", 9),
        ("small", 2, 1, 1, 20, 41.0, None, None),
    ]
