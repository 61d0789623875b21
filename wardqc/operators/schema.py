"""Schema checks against a declared contract, and per-cell type conformance.

`validate_schema` and `required_columns` only look at the schema; they never
scan data.  `conform_types` is one projection of per-cell conversions, so it
stays narrow (no shuffle) and pipelines into whatever follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardqc.contracts import Contract
from wardqc.functions.values import FLOATING, convert, null_nan

VALIDATION_SCHEMA = "position int, column_name string, actual string, expected string, status string"
REQUIRED_SCHEMA = "position int, column_name string, present boolean"


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def validation_rows(df_schema: T.StructType, contract: Contract) -> list[tuple]:
    actual = {f.name: type_name(f.dataType) for f in df_schema.fields}
    rows = []
    for pos, (column, expected) in enumerate(contract.columns, start=1):
        if column not in actual:
            rows.append((pos, column, "Not Found", expected, "Missing"))
        else:
            status = "Match" if actual[column] == expected else "Mismatch"
            rows.append((pos, column, actual[column], expected, status))
    return rows


def validate_schema(spark: SparkSession, df: DataFrame, contract: Contract) -> DataFrame:
    """Per declared column: actual type, expected type and Match, Mismatch or Missing.

    The status describes the input, so a column that conform_types can convert
    is still a Mismatch.  Equality of type names is strict.
    """
    return spark.createDataFrame(validation_rows(df.schema, contract), VALIDATION_SCHEMA)


def required_rows(columns: list[str], contract: Contract) -> list[tuple]:
    present = set(columns)
    return [(i, c, c in present) for i, c in enumerate(contract.required, start=1)]


def required_columns(spark: SparkSession, df: DataFrame, contract: Contract) -> DataFrame:
    """Each required column in contract order and whether it exists (case-sensitive)."""
    return spark.createDataFrame(required_rows(df.columns, contract), REQUIRED_SCHEMA)


def conform_types(df: DataFrame, contract: Contract) -> DataFrame:
    """Convert declared columns to their declared types, per cell.

    Values that cannot convert become NULL, NaN becomes NULL in floating
    columns, and columns outside the contract are kept as they are.  Running it
    twice gives the same result.
    """
    declared = contract.types
    exprs = []
    for field in df.schema.fields:
        name = field.name
        src = F.col(f"`{name}`")
        target = declared.get(name)
        if target is None:
            exprs.append(src)
        elif type_name(field.dataType) == target:
            expr = null_nan(src) if isinstance(field.dataType, FLOATING) else src
            exprs.append(expr.alias(name))
        else:
            exprs.append(convert(src, field.dataType, target).cast(target).alias(name))
    return df.select(*exprs)
