"""Export of the device table as key-value cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.functions.encode import encode_field_sql
from boxstream.operators.devices import stack_fields
from boxstream.schema import CELL_FAMILY, STORED_FIELDS


def encoded_rows(table: DataFrame, fields: Sequence[str] = STORED_FIELDS) -> DataFrame:
    """One row per table row and field: row_key, field, value as the bytes a key-value store keeps.

    Strings are UTF-8 (empty gives zero bytes), bigints 8 bytes big-endian,
    booleans one byte FF or 00. A null value stays null. Each value is
    encoded inside the one generator that unpivots the row, so the plan never
    carries 65 typed and 65 encoded columns at once.
    """
    return table.selectExpr(*stack_fields(["row_key"], fields, lambda q, name: encode_field_sql(q, name)))


def to_cells(table: DataFrame, fields: Sequence[str] = STORED_FIELDS, family: str = CELL_FAMILY) -> DataFrame:
    """Cells (row_key, family, qualifier, value): the qualifier is the field name.

    A null value gives no cell, as a put without that column would.
    """
    cells = encoded_rows(table, fields).where(F.col("value").isNotNull())
    return cells.select("row_key", F.lit(family).alias("family"), F.col("field").alias("qualifier"), "value")
