"""Column expressions for raw text: decoding, blank tests and line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at \r\n, \r or \n; \r\n is one break, not two.
LINE_BREAK = r"\r\n|\r|\n"


def decode_utf8(col: str | Column) -> Column:
    """Bytes to text as UTF-8; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def is_blank(col: str | Column) -> Column:
    """True when the text is empty or only white space; null for null text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^\s*$")


def strip_bom(col: Column) -> Column:
    """Drop a leading byte-order mark (U+FEFF) from decoded text."""
    return F.when(col.startswith("\ufeff"), F.substring(col, 2, 2147483647)).otherwise(col)


def split_lines(col: Column) -> Column:
    """Split text into its lines.

    Lines end at \\n, \\r\\n or \\r. A final line break adds no empty line, an
    empty text has no lines, and empty lines inside the text are kept.
    """
    parts = F.split(col, LINE_BREAK, -1)
    ends_with_break = col.rlike(r"[\r\n]\z")
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def split_payload_lines(col: Column) -> Column:
    """Split a payload into the lines a text archive stores.

    Unlike split_lines, an empty payload is one empty line, as writing it
    with a line terminator produces; a trailing break still adds no line.
    """
    parts = F.split(col, LINE_BREAK, -1)
    ends_with_break = col.rlike(r"[\r\n]\z")
    lines = F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    # Nearly all payloads are one line, and looking for a character costs far less than matching patterns.
    return F.when(~(col.contains("\n") | col.contains("\r")), F.array(col)).otherwise(lines)
