"""Deduplication and upserts by key. Both use map-side aggregation, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arpent.functions.columns import exprs


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, treating a null version as the oldest.

    The ``preserve`` columns are taken from the key's oldest row instead. Null keys are treated as equal.
    """
    return _deduplicate_by_key(
        df, keys, last_by=version, first_by=version, preserve=preserve
    )


def upsert_by_key(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Return ``existing`` with ``incoming`` upserted: insert new keys, update matching keys and delete nothing.

    An incoming row overwrites all columns except ``preserve``, even with nulls. If ``version`` columns are
    given, ``incoming`` may contain duplicate keys, and an older row never overwrites a newer one.
    """
    combined = existing.selectExpr("*", "false AS _incoming").unionByName(
        incoming.selectExpr("*", "true AS _incoming")
    )
    merged = _deduplicate_by_key(
        combined,
        keys,
        last_by=[*version, "_incoming"],
        first_by=["_incoming", *version],
        preserve=preserve,
    )
    return merged.drop("_incoming")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    last_by: Sequence[str],
    first_by: Sequence[str],
    preserve: Sequence[str],
) -> DataFrame:
    update_columns = [
        column for column in df.columns if column not in (*keys, *preserve)
    ]
    deduped = df.groupBy(*keys).agg(
        *exprs(
            f"max_by(struct({', '.join(update_columns)}), struct({', '.join(last_by)})) AS _last",
            *(
                f"min_by({column}, struct({', '.join(first_by)})) AS {column}"
                for column in preserve
            ),
        )
    )
    return deduped.selectExpr(
        *(
            f"_last.{column}" if column in update_columns else column
            for column in df.columns
        )
    )
