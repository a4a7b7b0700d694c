"""Parse and validate landed JSON lines against a table schema. Invalid lines never produce a table row."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from airtime.functions.json import is_string_or_missing, with_parsed_json
from airtime.schemas import Table

MALFORMED, INCOMPLETE = "malformed", "incomplete"


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each ``line``, adding a typed ``row`` struct if it is valid or a rejection ``reason`` if it is not.

    A line is malformed unless it is a single JSON object matching the table's types, and incomplete if a required
    column is null. Partition columns already in ``lines`` from partition discovery take precedence over JSON values.
    """
    schema = StructType.fromDDL(table.ddl)
    fields_ddl = ", ".join(
        f"`{name}`: {dtype.replace('string', 'variant')}"
        for name, dtype in table.fields.items()
    )
    document = F.col("document")
    partition_columns = set(table.folders) & set(lines.columns)
    typed_columns = {
        name: (F.col(name) if name in partition_columns else document[name]).try_cast(
            dtype
        )
        for name, dtype in table.fields.items()
    }
    is_well_formed = (
        document.isNotNull() & F.col("readable") & _matches_type(document, schema)
    )
    is_complete = _all_of(typed_columns[name].isNotNull() for name in table.required)
    reason = F.when(~is_well_formed, MALFORMED).when(~is_complete, INCOMPLETE)
    row = F.struct(*(column.alias(name) for name, column in typed_columns.items()))
    parsed = with_parsed_json(lines, "line", fields_ddl, allow_nan=True).withColumn(
        "reason", reason
    )
    return parsed.select(
        *lines.columns, "reason", F.when(F.col("reason").isNull(), row).alias("row")
    )


def _matches_type(value: Column, dtype: DataType) -> Column:
    """Recursively check that every value declared as a string is either a JSON string or missing."""
    match dtype:
        case StringType():
            return is_string_or_missing(value)
        case ArrayType():
            return value.isNull() | F.forall(
                value, lambda element: _matches_type(element, dtype.elementType)
            )
        case StructType():
            return _all_of(
                _matches_type(value[field.name], field.dataType) for field in dtype
            )
    return F.lit(True)


def _all_of(conditions) -> Column:
    return functools.reduce(operator.and_, conditions, F.lit(True))
