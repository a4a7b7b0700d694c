"""Strict JSON parsing. Spark's built-in parser ignores trailing content and accepts any value for a string field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_string_or_missing(value: Column) -> Column:
    """Check whether a variant value is a string or missing."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def with_parsed_json(
    df: DataFrame, json_col: str, fields_ddl: str, allow_nan: bool = False
) -> DataFrame:
    """Parse a column holding exactly one JSON object into ``document``. ``readable`` is true if all fields parsed.

    The text is parsed as the middle element of an array, between two sentinels derived from its hash. Both sentinels
    are intact only if the text is exactly one JSON value.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": allow_nan,
        "columnNameOfCorruptRecord": "rest",
    }
    sentinel = F.col("_seal")
    items = F.col("_envelope.items")
    sentinel_json = F.concat(F.lit('{"_seal":"'), sentinel, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['),
        F.concat_ws(",", sentinel_json, json_col, sentinel_json),
        F.lit("]}"),
    )
    parsed = F.from_json(
        envelope,
        f"items array<struct<{fields_ddl}, _seal: string>>, rest string",
        options,
    )
    is_one_value = (
        (F.size(items) == 3)
        & (F.get(items, 0)["_seal"] == sentinel)
        & (F.get(items, 2)["_seal"] == sentinel)
    )
    # explode_outer stops Spark from re-parsing the text for each downstream filter predicate.
    return (
        df.withColumn("_seal", F.xxhash64(json_col).cast("string"))
        .withColumn("_envelope", F.explode_outer(F.array(parsed)))
        .withColumns(
            {
                "document": F.when(is_one_value, items[1]),
                "readable": F.col("_envelope.rest").isNull(),
            }
        )
        .drop("_seal", "_envelope")
    )
