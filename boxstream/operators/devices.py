"""The keyed device table: last event per key, merges, and its field-row form.

The table holds one row per device row key: the key, the 65 stored fields of
the event that wrote it last, and that event's order columns. "Last" is
arrival order, not the event's own time field: a late event that arrives
last wins the whole row, as a key-value store without cell timestamps does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstream.schema import STORED_FIELDS

# Order columns of the topic: arrival is timestamp, then partition, offset, element.
ARRIVAL_ORDER: list[str] = ["timestamp", "partition", "offset", "element"]
# Order columns a device table row keeps.
ROW_ORDER: list[str] = ["timestamp", "partition", "offset"]


def _desc(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int = 1,
    rank: str | None = None,
    ties: bool = False,
) -> DataFrame:
    """Keep the last `n` rows per key by `order` (ascending = older), whole rows.

    row_number() over the key with a <= n filter becomes a WindowGroupLimit
    that keeps at most n rows per key in each map task before the shuffle,
    so a hot key sends at most n rows per task over the network.
    When `rank` is given, the 1-based position from the last is kept in that
    column. With `ties`, rows equal in `order` share a position (dense_rank),
    so exact copies stay together.
    """
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    col = rank or "_rank"
    fn = F.dense_rank() if ties else F.row_number()
    ranked = df.withColumn(col, fn.over(w)).where(F.col(col) <= n)
    return ranked if rank else ranked.drop(col)


def device_rows(events: DataFrame, fields: Sequence[str] = STORED_FIELDS) -> DataFrame:
    """Project keyed events to device table rows: row_key, the stored fields, order columns."""
    return events.select("row_key", *fields, *ROW_ORDER)


def latest_per_key(
    events: DataFrame,
    keys: Sequence[str] = ("row_key",),
    order: Sequence[str | Column] = ARRIVAL_ORDER,
) -> DataFrame:
    """The last event per key, as one whole row."""
    return latest_rows(events, keys, order)


def merge_device_table(
    current: DataFrame,
    events: DataFrame,
    fields: Sequence[str] = STORED_FIELDS,
    order: Sequence[str] = ARRIVAL_ORDER,
    keep: Sequence[str] = ROW_ORDER,
) -> DataFrame:
    """Upsert keyed events into the device table.

    A key with events takes its last event (by `order`) whole; other keys
    keep their current row; nothing is deleted. Events are newer than every
    current row, so the merge orders by source first (current rows, then
    events) and by arrival within the events. One shuffle on row_key does
    both the last-event pick and the merge. Applying the same events twice,
    or the events in consecutive parts, gives the same table.

    `keep` names the order columns the table stores; current rows carry
    theirs, missing order columns are null.
    """
    cur_cols = set(current.columns)
    new_cols = set(events.columns)
    extra = [c for c in order if c not in keep]

    def side(df: DataFrame, have: set[str], source: int) -> DataFrame:
        cols = [F.col(c) if c in have else F.lit(None).alias(c) for c in [*keep, *extra]]
        return df.select("row_key", *fields, *cols, F.lit(source).alias("_source"))

    cur = side(current, cur_cols, 0)
    new = side(events, new_cols, 1)
    both = _union_typed(cur, new)
    return latest_rows(both, ["row_key"], ["_source", *order]).select("row_key", *fields, *keep)


def _union_typed(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union by name where a column that is only a null literal on one side takes the other side's type."""
    types = {f.name: f.dataType for f in a.schema.fields}
    types.update({f.name: f.dataType for f in b.schema.fields if f.dataType.typeName() != "void"})

    def typed(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(n).cast(types[n]).alias(n) for n in a.columns])

    return typed(a).unionByName(typed(b))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def stack_fields(ids: Sequence[str], fields: Sequence[str], value_sql, after: Sequence[str] = (),
                 field: str = "field", value: str = "value") -> list[str]:
    """SQL select items that turn one wide row into one row per field with stack().

    One generator expression is analysed once, where a column-by-column
    unpivot costs one analysis round per column.
    """
    pairs = ", ".join(f"'{f}', {value_sql(_quoted(f), f)}" for f in fields)
    return [*[_quoted(c) for c in ids], f"stack({len(fields)}, {pairs}) AS ({_quoted(field)}, {_quoted(value)})",
            *[_quoted(c) for c in after]]


def field_rows(
    df: DataFrame,
    ids: Sequence[str],
    fields: Sequence[str] = STORED_FIELDS,
    field: str = "field",
    value: str = "value",
    after: Sequence[str] = (),
) -> DataFrame:
    """One row per input row and field: the id columns, the field name, its value as text.

    Values are strings unchanged, bigints in decimal, booleans 'true' or
    'false'; null values stay as rows with a null value. Columns in `after`
    are carried along and placed after the value.
    """
    return df.selectExpr(*stack_fields(ids, fields, lambda q, _: f"CAST({q} AS STRING)", after, field, value))


def changed_fields(current: DataFrame, winners: DataFrame, fields: Sequence[str] = STORED_FIELDS) -> DataFrame:
    """The fields that an upsert of `winners`, one event per key, changes in the `current` table.

    Result: row_key, field, change, old_value and new_value as text. A key that
    `current` lacks is 'inserted' with all its fields; a known one is 'updated'
    in those whose old and new text differ. Rows of either side move once, to
    the partition of their key.
    """
    old = current.select(F.col("row_key").alias("_key"), *[F.col(f).alias(f"_old_{f}") for f in fields])
    both = winners.select("row_key", *fields).join(old, F.col("row_key") == F.col("_key"), "left")
    known = both.withColumn("change", F.when(F.col("_key").isNull(), "inserted").otherwise("updated"))
    values = ", ".join(f"'{f}', CAST({_quoted('_old_' + f)} AS STRING), CAST({_quoted(f)} AS STRING)" for f in fields)
    rows = known.selectExpr("row_key", "change", f"stack({len(fields)}, {values}) AS (field, old_value, new_value)")
    differs = (F.col("change") == "inserted") | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return rows.where(differs).select("row_key", "field", "change", "old_value", "new_value")
