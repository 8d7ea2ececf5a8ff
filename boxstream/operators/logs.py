"""Log files to text lines.

Input is a directory listing with file contents, as Spark's binaryFile
source returns it (path, modificationTime, length, content). Files whose
name starts with '_' or '.' are skipped, names ending in '.gz' are
gunzipped, a leading byte-order mark is dropped and invalid UTF-8 becomes
U+FFFD. Lines end at \\n, \\r\\n or \\r.

Decoding, line splitting and numbering run in the JVM; only gunzip, which
Spark SQL has no function for, runs in an Arrow-batched pandas UDF, and only
for .gz files.
"""

from __future__ import annotations

import sys
import logging
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxstream.functions.text import decode_utf8, split_lines, strip_bom

# Ship this module's UDF code with the UDF, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_GUNZIP = T.StructType([
    T.StructField("data", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

# The first two bytes of gzip data.
GZIP_START = b"\x1f\x8b"

# Bytes of compressed data that are read at a time.
_PIECE = 1 << 16


def _gunzip_one(path: str, blob: bytes | None) -> tuple[bytes | None, str | None]:
    """Decompress gzip data, all members, with zero bytes allowed after each.

    On an error keep only the complete lines read before it.
    """
    if blob is None:
        return None, None
    out = bytearray()
    data = bytes(blob)
    try:
        while data:
            d = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
            at = 0
            while at < len(data) and not d.eof:
                before, piece = d.copy(), data[at : at + _PIECE]
                try:
                    out += d.decompress(piece)
                except zlib.error:
                    # A piece with an error gives no output; byte by byte, all that comes before the error does.
                    for i in range(len(piece)):
                        out += before.decompress(piece[i : i + 1])
                    raise
                at += _PIECE
            if not d.eof:
                raise EOFError("compressed file ended before the end-of-stream marker was reached")
            data = (d.unused_data + data[at:]).lstrip(b"\0")
        return bytes(out), None
    except (zlib.error, EOFError) as err:
        message = f"{type(err).__name__}: {err}"
        log.warning("skipping unreadable log file %s: %s", path, message)
        last_break = max(out.rfind(b"\n"), out.rfind(b"\r"))
        kept = bytes(out[: last_break + 1]) if last_break >= 0 else b""
        return kept, message


@F.pandas_udf(_GUNZIP)
def gunzip(paths: pd.Series, blobs: pd.Series) -> pd.DataFrame:
    """Per file: the gunzipped bytes and, when the data is not valid gzip, the error."""
    pairs = [_gunzip_one(p, b) for p, b in zip(paths, blobs)]
    return pd.DataFrame({"data": [p[0] for p in pairs], "error": [p[1] for p in pairs]})


def file_name(path: Column) -> Column:
    """Last part of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def visible_files(files: DataFrame) -> DataFrame:
    """Drop files whose name starts with '_' or '.', as Spark's file sources do."""
    return files.where(~file_name(F.col("path")).rlike(r"^[_.]"))


def decoded_files(files: DataFrame, by_content: bool = False) -> DataFrame:
    """Per visible file: path, its bytes after gunzip, and a decode error (null when readable).

    Names ending in '.gz' are gunzipped; with by_content only if the content
    begins as gzip data does, and a misnamed file keeps its own bytes.
    """
    is_gz = F.col("path").endswith(".gz")
    if by_content:
        is_gz = is_gz & (F.substring("content", 1, 2) == F.lit(GZIP_START))
    # Only .gz contents cross into Python; other files pass a null.
    visible = visible_files(files).select(
        "path", "content", gunzip(F.col("path"), F.when(is_gz, F.col("content"))).alias("_gz")
    )
    return visible.select(
        "path",
        F.when(is_gz, F.col("_gz.data")).otherwise(F.col("content")).alias("data"),
        F.col("_gz.error").alias("error"),
    )


def _lines(decoded: DataFrame) -> DataFrame:
    text = strip_bom(decode_utf8("data"))
    return decoded.select(
        "path", F.posexplode(split_lines(text)).alias("line_no", "line")
    ).select("path", (F.col("line_no") + 1).cast("bigint").alias("line_no"), "line")


def log_lines(files: DataFrame, skip_unreadable: bool = True) -> DataFrame:
    """One row per line: path, line_no (from 1 within the file), line.

    With skip_unreadable, a file that cannot be decoded (such as a '.gz' that
    is not gzip) is logged and gives only the complete lines read before the
    error. Without it, a '.gz' that is not gzip gives its own text, and one that
    breaks off fails the job.
    """
    decoded = decoded_files(files, by_content=not skip_unreadable)
    if not skip_unreadable:
        decoded = decoded.select(
            "path",
            F.when(F.col("error").isNotNull(),
                   F.raise_error(F.concat(F.lit("cannot read log file "), F.col("path"), F.lit(": "), F.col("error"))))
            .otherwise(F.col("data")).alias("data"),
        )
    return _lines(decoded)


def unreadable_files(files: DataFrame) -> DataFrame:
    """The skip log: path and error of every visible file that cannot be decoded."""
    return decoded_files(files).where(F.col("error").isNotNull()).select("path", "error")
