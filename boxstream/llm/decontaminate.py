"""Find benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxstream.llm.common import cut_lineage, rows_that_may_match

# Placeholders are private-use characters, which _words() keeps as parts of words.
NAME, NUMBER, UNIT, POINT = "\ue000", "\ue001", "\ue002", "\ue003"

# Units of measure that may follow a number.
UNITS = (
    "mm|cm|m|km|in|inch|inches|ft|foot|feet|yd|yards?|mi|miles?|metres?|meters?|kilometres?|kilometers?|"
    "mg|g|kg|t|oz|lbs?|pounds?|grams?|kilograms?|tons?|ml|cl|l|litres?|liters?|gallons?|"
    "ms|s|sec|seconds?|min|minutes?|h|hrs?|hours?|days?|weeks?|months?|years?|"
    "usd|eur|gbp|dollars?|cents?|euros?|percent|kmh|mph|kwh|kw|w|v|hz|khz|mhz|ghz|kb|mb|gb|tb"
)


def _aligned(text: Column) -> Column:
    """Text in which a number is one word and its unit another, as in '3.5 kg' and '3,5kg'."""
    joined = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", POINT)
    return F.when(text.rlike(r"\p{N}"), F.regexp_replace(joined, r"(?<=\p{N})(?=\p{L})", " ")).otherwise(text)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, rf"[^\p{{L}}\p{{N}}{NAME}-{POINT}]+"), lambda w: w != "")


def slot_words(text: Column) -> Column:
    """The words of a text, lower case, at the same places as in template_words()."""
    return _words(F.lower(_aligned(text)))


def template_words(text: Column) -> Column:
    """The words of a text with numbers, units after numbers and names replaced by placeholders.

    A name is a capitalised word that does not begin a sentence.
    """
    text = _aligned(text)
    numbered = F.regexp_replace(text, rf"\p{{N}}[\p{{N}}{POINT}]*", NUMBER)
    measured = F.regexp_replace(numbered, rf"(?i)(?<={NUMBER}\s)(?:{UNITS})(?!\p{{L}})", UNIT)
    text = F.when(text.rlike(r"\p{N}"), measured).otherwise(text)
    named = F.regexp_replace(text, r"(?<=[^.!?\s]\s)\p{Lu}\p{Ll}+(?![\p{L}\p{N}])", NAME)
    return _words(F.lower(named))


def _windows(words: DataFrame, width: int | Column, keep: list[str]) -> DataFrame:
    """A hash for every run of `width` words, with its position from 0."""
    starts = F.when(F.size("words") >= width, F.sequence(F.lit(1), F.size("words") - width + 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, width)))
    return words.select(*keep, F.posexplode(hashes).alias("position", "window"))


def _covered(spans: Column) -> Column:
    """The words that sorted spans (start, length) cover: total, and longest, the longest unbroken run."""

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(span["start"] + span["length"], done["end"])
        new = end - F.greatest(span["start"], done["end"])
        run = F.when(span["start"] <= done["end"], done["run"] + new).otherwise(new)
        return F.struct((done["total"] + new).alias("total"), F.greatest(done["longest"], run).alias("longest"), run.alias("run"), end.alias("end"))

    return F.aggregate(spans, F.struct(*[F.lit(0).alias(name) for name in ("total", "longest", "run", "end")]), add)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, width: int = 8, min_share: float = 0.5, min_run: int = 13) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, whole or in part.

    Result: doc_id, item_id, share (of the item's words that lie in windows
    found in the document), position (the first, in words) and slots (how many
    placeholder values were compared).

    Both sides become templates, in which typed placeholders stand for
    numbers, names and units, and are compared by all windows of `width` words.
    At least half of a window's words must be plain words. Where an item's
    windows line up with a place in the document, a name or number that recurs
    in the item must recur at the same places in the document; different ones
    may become equal. At places that fail this, only windows copied with their
    values count. A pair is reported from `min_share` of the item's words on, or
    if `min_run` of them stand in the document in a row.

    An item without a usable window, because it is short or mostly numbers and
    names, is found where all its words stand unchanged in a row.

    Null texts and texts without words match nothing; repeated rows give the
    same pairs once. Rows without a doc_id or item_id
    are left out. Empty tables give an empty result.
    """
    docs = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    items = items.select("item_id", template_words(F.col("text")).alias("words"), slot_words(F.col("text")).alias("values"))
    places = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.struct(
        i.alias("at"), F.get("words", F.col("position") + i).alias("word"), F.get("values", F.col("position") + i).alias("value")
    ))
    asked = (
        _windows(items, width, ["item_id", "words", "values"])
        .withColumn("slots", F.filter(places, lambda p: p["word"].isin(NAME, NUMBER, UNIT)))
        .where(F.size("slots") * 2 <= width)
        .select("item_id", F.col("position").alias("start"), F.lit(width).alias("length"), "window", "slots")
    )
    asked = cut_lineage(asked)
    whole = cut_lineage(
        items.where(F.size("values") > 0)
        .join(asked, "item_id", "left_anti")
        .select(
            "item_id", F.lit(0).alias("start"), F.size("values").alias("length"), F.xxhash64("values").alias("window"),
            F.array().cast(asked.schema["slots"].dataType).alias("slots"),
        )
    )
    totals = asked.unionByName(whole).groupBy("item_id").agg(_covered(F.array_sort(F.collect_set(F.struct("start", "length"))))["total"].alias("n_words"))

    found = _windows(docs.select("doc_id", template_words(F.col("text")).alias("words")), width, ["doc_id"])
    hits = rows_that_may_match(found, F.col("window"), asked.select("window")).join(asked, "window")
    lengths = [row.length for row in whole.select("length").distinct().collect()]
    if lengths:
        runs = docs.select("doc_id", slot_words(F.col("text")).alias("words")).select("*", F.explode(F.lit(lengths)).alias("run"))
        found = _windows(runs, F.col("run"), ["doc_id"])
        hits = hits.unionByName(rows_that_may_match(found, F.col("window"), whole.select("window")).join(whole, "window"))
    hits = cut_lineage(hits.select("doc_id", "item_id", "position", "start", "length", "slots"))

    # Values are read only from documents that have a hit with placeholders.
    with_slots = hits.where(F.size("slots") > 0)
    near = rows_that_may_match(docs, F.col("doc_id"), with_slots.select("doc_id"))
    values = near.select("doc_id", slot_words(F.col("text")).alias("doc_values"))

    def at_places(rows: DataFrame, given: Callable[[Column], Column]) -> DataFrame:
        pairs = F.transform("slots", lambda s: F.struct(s["value"].alias("asked"), given(s).alias("given")))
        window = F.struct("start", "length", pairs.alias("pairs"))
        return rows.select("doc_id", "item_id", (F.col("position") - F.col("start")).alias("place"), window.alias("found"))

    plain = at_places(hits.where(F.size("slots") == 0), lambda s: s["value"])
    filled = at_places(with_slots.join(values, "doc_id"), lambda s: F.get("doc_values", F.col("position") + s["at"]))
    aligned = plain.unionByName(filled).groupBy("doc_id", "item_id", "place").agg(F.collect_set("found").alias("found"))
    aligned = aligned.withColumn("pairs", F.array_distinct(F.flatten("found.pairs")))
    n_slots, n_asked = F.size("pairs"), F.size(F.array_distinct("pairs.asked"))
    copied = F.filter("found", lambda w: F.forall(w["pairs"], lambda p: p["asked"].eqNullSafe(p["given"])))
    counted = F.when(n_slots == n_asked, F.col("found")).otherwise(copied)
    spans = F.array_sort(F.transform(counted, lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"))))
    judged = aligned.select("doc_id", "item_id", "place", n_slots.alias("slots"), spans.alias("spans")).where(F.size("spans") > 0)
    shares = judged.groupBy("doc_id", "item_id").agg(
        _covered(F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))))["total"].alias("n"),
        F.max(_covered(F.col("spans"))["longest"]).alias("run"),
        F.min(F.col("place") + F.get("spans", F.lit(0))["start"]).cast("long").alias("position"),
        F.max("slots").alias("slots"),
    )
    return (
        shares.join(totals, "item_id")
        .withColumn("share", F.col("n") / F.col("n_words"))
        .where((F.col("share") >= min_share) | (F.col("run") >= min_run))
        .select("doc_id", "item_id", "share", "position", "slots")
    )
