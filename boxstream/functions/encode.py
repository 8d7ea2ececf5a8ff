"""Byte encodings of stored values, as a key-value store keeps them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxstream.schema import FIELD_TYPES


def encode_string(col: Column) -> Column:
    """UTF-8 bytes; an empty string gives zero bytes, null stays null."""
    return col.cast("binary")


def encode_long(col: Column) -> Column:
    """8 bytes, big-endian two's complement (hex() of a negative long is already 16 digits)."""
    return F.unhex(F.lpad(F.hex(col), 16, "0"))


def encode_boolean(col: Column) -> Column:
    """One byte: FF for true, 00 for false."""
    return F.when(col, F.unhex(F.lit("FF"))).when(~col, F.unhex(F.lit("00")))


def encode_field(name: str, col: Column | None = None) -> Column:
    """Encode an event field by its declared type."""
    c = F.col(name) if col is None else col
    kind = FIELD_TYPES[name]
    if kind == "bigint":
        return encode_long(c)
    if kind == "boolean":
        return encode_boolean(c)
    return encode_string(c)


def encode_field_sql(quoted: str, name: str) -> str:
    """SQL form of encode_field for a quoted column name."""
    kind = FIELD_TYPES[name]
    if kind == "bigint":
        return f"unhex(lpad(hex({quoted}), 16, '0'))"
    if kind == "boolean":
        return f"CASE WHEN {quoted} THEN X'FF' WHEN NOT {quoted} THEN X'00' END"
    return f"CAST({quoted} AS BINARY)"
