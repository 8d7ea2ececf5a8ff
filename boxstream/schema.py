"""Declared schemas: the device event, the stored device row and the report."""

from __future__ import annotations

from pyspark.sql import types as T

# The 68 fields of a device event, in declared (alphabetical) order, with the
# JSON type each one must have: "string", "bigint" (a whole number that fits
# 64 bits) or "boolean".
EVENT_FIELDS: list[tuple[str, str]] = [
    ("adType", "string"), ("analyticId", "string"), ("androidId", "string"),
    ("bdCpu", "string"), ("bdModel", "string"), ("blockId", "string"),
    ("buildBoard", "string"), ("channel", "string"), ("cid", "bigint"),
    ("city", "string"), ("cityCode", "string"), ("country", "string"),
    ("cpuCnt", "bigint"), ("cpuName", "string"), ("definition", "string"),
    ("deviceId", "string"), ("deviceName", "string"), ("dpi", "bigint"),
    ("duration", "bigint"), ("endTime", "bigint"), ("entry1", "string"),
    ("entry1Id", "string"), ("eth0Mac", "string"), ("eventKey", "string"),
    ("eventName", "string"), ("eventType", "string"), ("eventValue", "string"),
    ("index", "bigint"), ("ip", "string"), ("ipaddr", "string"),
    ("isVip", "boolean"), ("isp", "string"), ("kafkaTopic", "string"),
    ("largeMem", "bigint"), ("limitMem", "bigint"), ("name", "string"),
    ("nameId", "string"), ("openId", "string"), ("optType", "string"),
    ("page", "string"), ("pkg", "string"), ("pluginPkg", "string"),
    ("pluginVercode", "bigint"), ("pos", "bigint"), ("prePage", "string"),
    ("prevue", "bigint"), ("province", "string"), ("rectime", "bigint"),
    ("screen", "string"), ("serial", "string"), ("session", "string"),
    ("site", "string"), ("specId", "bigint"), ("subName", "string"),
    ("time", "bigint"), ("topic", "string"), ("topicCid", "string"),
    ("topicId", "string"), ("topicType", "string"), ("touch", "boolean"),
    ("uid", "string"), ("url", "string"), ("uuid", "string"),
    ("verCode", "bigint"), ("verName", "string"), ("wlan0Mac", "string"),
    ("x", "string"), ("y", "string"),
]

# Declared by the event but never written to the device table.
UNSTORED_FIELDS: tuple[str, ...] = ("adType", "blockId", "index")

EVENT_FIELD_NAMES: list[str] = [name for name, _ in EVENT_FIELDS]
FIELD_TYPES: dict[str, str] = dict(EVENT_FIELDS)

# The 65 fields the device table keeps, in declared order.
STORED_FIELDS: list[str] = [n for n in EVENT_FIELD_NAMES if n not in UNSTORED_FIELDS]

# The two fields that form a device's row key, uuid + "_" + androidId.
KEY_FIELDS: tuple[str, str] = ("uuid", "androidId")

# Column family of every exported cell.
CELL_FAMILY = "f1"

# Name of the column that carries the raw text of an event that failed to parse.
CORRUPT_COLUMN = "_corrupt_record"

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "boolean": T.BooleanType()}

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in EVENT_FIELDS]
)

# Schema handed to from_json: the event as the element of an array, a mark that
# follows it, and a column for corrupt input.
PARSE_SCHEMA = T.StructType([
    T.StructField("e", T.ArrayType(EVENT_SCHEMA), True),
    T.StructField("_end", T.IntegerType(), True),
    T.StructField(CORRUPT_COLUMN, T.StringType(), True),
])

# Topic records in the shape Spark's Kafka source produces.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Order columns that locate the topic record (and array element) that wrote a row.
TOPIC_ORDER: list[str] = ["timestamp", "partition", "offset", "element"]

# A directory listing as Spark's binaryFile source returns it.
LOG_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modificationTime", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])


def device_table_schema() -> T.StructType:
    """Schema of the keyed device table: row key, 65 stored fields, order columns."""
    fields = [T.StructField("row_key", T.StringType(), True)]
    fields += [EVENT_SCHEMA[name] for name in STORED_FIELDS]
    fields += [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
    ]
    return T.StructType(fields)
