"""Schema discovery: the field names and JSON value kinds present in raw lines."""

from __future__ import annotations

import sys
import json

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDF code with the UDF, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS = T.ArrayType(T.StructType([
    T.StructField("field_name", T.StringType()),
    T.StructField("kind", T.StringType()),
]))

_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def _reject_constant(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


def _kind(value: object) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if _LONG_MIN <= value <= _LONG_MAX else "number"
    if isinstance(value, float):
        return "number"
    if isinstance(value, dict):
        return "struct"
    if isinstance(value, list):
        return "array"
    return "string"


def _line_kinds(line: str | None) -> list[dict] | None:
    """Top-level (field, kind) pairs of a line that is a JSON object or an array of objects."""
    if line is None:
        return None
    try:
        doc = json.loads(line, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    objects = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else []
    if not all(isinstance(o, dict) for o in objects):
        return None
    return [{"field_name": k, "kind": _kind(v)} for o in objects for k, v in o.items()]


@F.pandas_udf(_PAIRS)
def json_field_kinds(lines: pd.Series) -> pd.Series:
    """Per line, the top-level field names with the JSON kind of each value (null for JSON null).

    Strict JSON: single quotes, trailing text and NaN make the line no object.
    A repeated name keeps its last value.
    """
    return lines.map(_line_kinds)


def infer_field_kinds(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per distinct top-level field name (exact case) with its kind over all non-null values.

    kind is 'boolean', 'bigint' (whole numbers fitting 64 bits), 'double'
    (numbers, not all such integers), 'struct', 'array', or 'string', which
    also covers mixed kinds and fields only ever null. Each line's fields are
    found in parallel; the per-field result is a partial-then-final
    aggregation, so only one small row per field and task crosses the network.
    """
    pairs = lines.select(F.explode(json_field_kinds(F.col(text))).alias("p")).select("p.*")
    k = F.col("kind")
    agg = pairs.groupBy("field_name").agg(
        F.count(k).alias("n"),
        F.count(F.when(k == "boolean", 1)).alias("booleans"),
        F.count(F.when(k == "bigint", 1)).alias("bigints"),
        F.count(F.when(k.isin("bigint", "number"), 1)).alias("numbers"),
        F.count(F.when(k == "struct", 1)).alias("structs"),
        F.count(F.when(k == "array", 1)).alias("arrays"),
    )
    n = F.col("n")
    kind = (
        F.when(n == 0, "string")
        .when(F.col("booleans") == n, "boolean")
        .when(F.col("bigints") == n, "bigint")
        .when(F.col("numbers") == n, "double")
        .when(F.col("structs") == n, "struct")
        .when(F.col("arrays") == n, "array")
        .otherwise("string")
    )
    return agg.select("field_name", kind.alias("kind"))
