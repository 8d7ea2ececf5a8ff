"""From topic records to validated, typed device events.

records  -> one row per topic record with its payload as text
events   -> one row per event: a JSON array payload gives one event per element
classify -> each event parsed against the declared schema and given a status

Statuses, first match wins:

    blank          the payload text is empty or only white space
    malformed      the event text is not a JSON object
    type_mismatch  a declared field holds a value of the wrong JSON type
    missing_key    uuid or androidId is null or absent
    missing_field  another required field is null or absent
    ok             everything else; an empty string is a value
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxstream.functions.keys import device_key
from boxstream.functions.text import decode_utf8
from boxstream.schema import (
    CORRUPT_COLUMN,
    EVENT_FIELD_NAMES,
    KEY_FIELDS,
    PARSE_SCHEMA,
    STORED_FIELDS,
)

STATUSES: tuple[str, ...] = ("blank", "malformed", "type_mismatch", "missing_key", "missing_field", "ok")
REJECT_STATUSES: tuple[str, ...] = ("malformed", "type_mismatch", "missing_key", "missing_field")

# Columns that identify one topic record; rows equal in these are copies. The
# record's topic is renamed, since events have a field of their own named topic.
RECORD_ID: list[str] = ["record_topic", "partition", "offset"]
# Columns that identify one event: a record, then the element within it.
EVENT_ID: list[str] = RECORD_ID + ["element"]

# Slots that record positions are hashed into when copies are looked for.
POSITION_SLOTS = 1 << 20

# A payload that starts, after white space, with '[' may be an array of events.
ARRAY_PATTERN = r"^\s*\["
# Empty or only white space, that of Unicode included.
BLANK_PATTERN = r"(?U)^\s*\z"
# Accept only what the JSON standard allows.
_STRICT = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"


def topic_records(messages: DataFrame) -> DataFrame:
    """Keep each record's payload as UTF-8 text; records with a null payload are dropped.

    Input has the shape of Spark's Kafka source (key, value, topic, partition,
    offset, timestamp, timestampType). The result keeps the topic (as
    record_topic), partition, offset and timestamp and replaces value by its
    text; invalid bytes become U+FFFD and everything else, white space and
    line breaks included, is kept.
    """
    return messages.where(F.col("value").isNotNull()).select(
        F.col("topic").alias("record_topic"), "partition", "offset", "timestamp",
        decode_utf8("value").alias("value"),
    )


def _position_slot() -> Column:
    return F.pmod(F.xxhash64(*RECORD_ID), F.lit(POSITION_SLOTS)).alias("_slot")


def repeated_slots(records: DataFrame) -> DataFrame:
    """Slots of the record positions that occur more than once, each slot once: at most POSITION_SLOTS rows."""
    repeated = records.groupBy(*RECORD_ID).agg(F.count("*").alias("_n")).where("_n > 1")
    return repeated.select(_position_slot()).distinct()


def distinct_records(records: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per record: rows repeating a record's position are copies, equal in every column.

    Payloads are not shuffled to find copies. Positions are counted from their
    own narrow columns, and those that occur more than once mark slots of a
    hash of fixed size, which bounds the broadcast. Rows in unmarked slots pass
    as they are; only the others go through a distinct.

    `repeated` is what repeated_slots() gives for the records, for callers that hold it.
    """
    slots = F.broadcast(repeated_slots(records) if repeated is None else repeated)
    slotted = records.withColumn("_slot", _position_slot())
    once = slotted.join(slots, "_slot", "left_anti").drop("_slot")
    return once.unionByName(slotted.join(slots, "_slot", "left_semi").drop("_slot").distinct())


def _items_sql(text: str) -> str:
    """SQL form of the events a payload holds, as an array of JSON texts.

    A payload whose text starts (after white space) with '[' and is a JSON
    array gives its elements; any other payload is a single event. The text is
    parsed as a member of an object with a last member of its own, since the
    parser ignores what follows a complete value. Strings lose their quotes in
    an array<string>, so their JSON text is taken from the variant form.
    """
    wrapped = f"""concat('{{"e":', {text}, ',"v":', {text}, ',"_end":1}}')"""
    parsed = f"from_json({wrapped}, 'e array<string>, v array<variant>, _end int', map({_STRICT}))"
    element = (
        "CASE WHEN t IS NULL THEN 'null' WHEN schema_of_variant(get(p.v, i)) = 'STRING' "
        "THEN to_json(get(p.v, i)) ELSE t END"
    )
    elements = f"transform(array({parsed}), p -> CASE WHEN p._end = 1 THEN transform(p.e, (t, i) -> {element}) END)[0]"
    return f"coalesce(CASE WHEN {text} RLIKE {_sql_str(ARRAY_PATTERN)} THEN {elements} END, array({text}))"


def split_payloads(records: DataFrame, text: str = "value") -> DataFrame:
    """One row per event: element numbers array elements from 0, others are element 0.

    The event's text replaces the payload in column `text`.
    """
    others = [c for c in records.columns if c != text]
    return records.select(*others, F.posexplode(F.expr(_items_sql(_quoted(text)))).alias("element", text))


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _parse_sql(event: str) -> str:
    """SQL form of one strict parse of an event text.

    The event is the only element of `e` and `_end` is 1 exactly when the text is one JSON object.
    """
    wrapped = f"""concat('{{"e":[', {event}, '],"_end":1}}')"""
    options = f"map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', '{CORRUPT_COLUMN}', {_STRICT})"
    return f"from_json({wrapped}, {_sql_str(PARSE_SCHEMA.json())}, {options})"


def _last_names_sql(event: str) -> str:
    """SQL form of an object's text with only the last of repeated names."""
    entries = f"map_entries(from_json({event}, 'map<string,variant>', map({_STRICT})))"
    last = "filter(m, (x, i) -> NOT exists(slice(m, i + 2, size(m)), y -> y.key = x.key))"
    # Each member is written as an object of its own, whose braces are cut off.
    members = f"transform({last}, x -> regexp_extract(to_json(map(x.key, x.value)), '(?s)^.(.*).$', 1))"
    return f"""transform(array({entries}), m -> concat('{{', array_join({members}, ','), '}}'))[0]"""


def _status_sql(event: str, parsed: str, required: Iterable[str]) -> str:
    """SQL form of the status rules for an event text and its parse."""
    found = f"get({parsed}.e, 0)"
    missing = " OR ".join(f"{found}.`{n}` IS NULL" for n in required if n not in KEY_FIELDS) or "false"
    return (
        f"CASE WHEN {event} RLIKE {_sql_str(BLANK_PATTERN)} THEN 'blank' "
        f"WHEN NOT coalesce({parsed}._end = 1 AND size({parsed}.e) = 1 AND {found} IS NOT NULL, false) THEN 'malformed' "
        f"WHEN {parsed}.{CORRUPT_COLUMN} IS NOT NULL THEN 'type_mismatch' "
        f"WHEN {found}.`{KEY_FIELDS[0]}` IS NULL OR {found}.`{KEY_FIELDS[1]}` IS NULL THEN 'missing_key' "
        f"WHEN {missing} THEN 'missing_field' ELSE 'ok' END"
    )


def classify_events(
    records: DataFrame,
    text: str = "value",
    required: Sequence[str] = STORED_FIELDS,
) -> DataFrame:
    """Split payloads into events, parse each against the 68 declared fields and give it a status.

    `records` holds a payload text column `text` plus any order columns, which
    are carried along. The result has those columns, `element`, `event` (the
    event's JSON text), the 68 typed event fields and `status`.

    `required` lists the stored fields that must be present: all 65 by
    default; the key fields uuid and androidId are always required.

    Parse and status run inside the generator that splits arrays: the JSON
    is parsed once per event (a first transform), again only where a name is
    repeated and a type is wrong (a second one), the status is computed from
    the parsed struct (a third one), and filters on the status see a plain
    generated column. Written as projections instead, the optimizer
    would copy the parse into each filter and expand the 65-field status
    test through every column alias. The expressions are written as SQL text
    so the whole step is analysed in two rounds, not one per column.
    """
    others = [c for c in records.columns if c != text]
    parsed = f"transform({_items_sql(_quoted(text))}, t -> named_struct('event', t, 'parsed', {_parse_sql('t')}))"
    # A field of the wrong type may be one that a later field of the same name replaces.
    names = "json_object_keys(x.event)"
    settled = (
        f"transform({parsed}, x -> CASE WHEN x.parsed.{CORRUPT_COLUMN} IS NOT NULL AND x.parsed._end = 1 "
        f"AND size({names}) > size(array_distinct({names})) "
        f"THEN named_struct('event', x.event, 'parsed', coalesce({_parse_sql(_last_names_sql('x.event'))}, x.parsed)) ELSE x END)"
    )
    with_status = (
        f"transform({settled}, x -> named_struct('event', x.event, 'parsed', get(x.parsed.e, 0), "
        f"'status', {_status_sql('x.event', 'x.parsed', required)}))"
    )
    quoted_others = [_quoted(c) for c in others]
    exploded = records.selectExpr(*quoted_others, f"posexplode({with_status}) AS (element, _item)")
    return exploded.selectExpr(
        *quoted_others,
        "element",
        "_item.event AS event",
        *[f"_item.parsed.`{name}` AS `{name}`" for name in EVENT_FIELD_NAMES],
        "_item.status AS status",
    )


def accepted_events(classified: DataFrame) -> DataFrame:
    """Events with status ok, with their device row key."""
    return classified.where(F.col("status") == "ok").withColumn("row_key", device_key())


def topic_events(messages: DataFrame, required: Sequence[str] = STORED_FIELDS) -> DataFrame:
    """Classified events of topic records, with order columns record_topic, partition, offset, element, timestamp."""
    return classify_events(topic_records(messages), required=required)
