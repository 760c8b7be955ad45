"""Helpers for adding result columns to a DataFrame without altering or colliding with its other columns."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from arpent.functions.columns import ColumnOrName, as_column
from arpent.llm.text import chunks

MAX_MODEL_BYTES = 256 << 20

# Takes non-null texts and returns a dict mapping each result column name to one value per text.
TextFunction = Callable[[pa.Array], dict]


def pack_rows(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add the named working columns. Column pruning still applies."""
    return df.select(
        F.struct("*").alias("row"),
        *(as_column(value).alias(name) for name, value in columns.items()),
    )


def unpack_rows(packed: DataFrame, **results: ColumnOrName) -> DataFrame:
    """Reverse ``pack_rows``, returning the original columns followed by the named results."""
    result_columns = [as_column(value).alias(name) for name, value in results.items()]
    return _drop_replaced_columns(
        packed.select("row.*", *result_columns), len(result_columns)
    )


def _drop_replaced_columns(df: DataFrame, num_added: int) -> DataFrame:
    """Drop columns that share a name with one of the last ``num_added``. Selects by position, as names may repeat."""
    names = df.columns
    first_added = len(names) - num_added
    replaced = {name.lower() for name in names[first_added:]}
    keep_indices = [
        index
        for index, name in enumerate(names)
        if index >= first_added or name.lower() not in replaced
    ]
    renamed = df.toDF(*(f"c{index}" for index in range(len(names))))
    return renamed.select(
        *(F.col(f"c{index}").alias(names[index]) for index in keep_indices)
    )


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a large value for use as a join or grouping key."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def make_text_udf(
    spark: SparkSession, function: TextFunction, schema: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``function`` to small batches of whole texts and returns a struct of results.

    The function and any model it captures are broadcast after a size check. Invalid UTF-8 bytes are converted to
    replacement characters before the function is called.
    """
    payload = cloudpickle.dumps(function)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(payload)} bytes is too large to broadcast; lower its size parameters."
        )
    broadcast_payload = spark.sparkContext.broadcast(payload)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def to_struct_array(columns: dict) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(columns[f.name], f.type) for f in fields], fields=fields
        )

    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_function = pickle.loads(broadcast_payload.value)
        for texts in batches:
            yield pa.concat_arrays(
                [to_struct_array(text_function(chunk)) for chunk in chunks(texts)]
            )

    udf = F.arrow_udf(apply_to_texts, result_type)
    return lambda text: udf(F.make_valid_utf8(text.cast("string")))


def with_text_results(
    docs: DataFrame, text: ColumnOrName, function: TextFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed independently for each text without a shuffle."""
    results = make_text_udf(docs.sparkSession, function, schema)(as_column(text))
    # Wrap the UDF in a generator so that a filter on its results does not evaluate it a second time.
    with_results = docs.select("*", F.inline(F.array(results)))
    return _drop_replaced_columns(
        with_results, len(with_results.columns) - len(docs.columns)
    )
