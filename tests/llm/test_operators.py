"""Each operator on small rows made up for the tests, odd rows included."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxstream.llm.chat_format import chat_digests, format_chats, parse_chat
from boxstream.llm.common import amount_before, cut_lineage, drop_rows, share_below, training_sample
from boxstream.llm.components import connected_components
from boxstream.llm.decontaminate import benchmark_matches
from boxstream.llm.exact_dedup import exact_groups
from boxstream.llm.language_id import identify_languages
from boxstream.llm.license_scan import license_labels, scan_licenses
from boxstream.llm.mixing import letter_share, mix_sources, word_count
from boxstream.llm.near_dedup import near_duplicates
from boxstream.llm.quality_sampling import resample_by_quality
from boxstream.llm.toxicity import score_toxicity, windows_of
from boxstream.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, lang string, source string, size string, hash string"
LABELS = "doc_id long, quality int, toxic int"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, ties, repeated rows and extra columns with names the operators use."""
    long = words(random.Random(1), 60_000)
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "same text here", "en", "a"), (3, "same text here", "en", "a"),
            (4, "same text here", None, "b"), (5, long, "de", "b"), (6, " \t\n ", "de", None), (7, "!!! 123 ???", "fr", "é"), (None, "same text here", "en", "a")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


def mixed(docs):
    return mix_sources(docs, word_count(F.col("text")), letter_share(F.col("text")))


def jobs(spark):
    labels = spark.createDataFrame([(3, 1, 0), (4, 1, 1), (5, None, 1), (None, 1, 1)], LABELS)
    asked = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "item_id long, text string")
    return {
        "mix": mixed, "exact": exact_groups, "near": near_duplicates, "language": identify_languages, "license": license_labels,
        "leaks": lambda d: benchmark_matches(d, asked), "quality": lambda d: resample_by_quality(d, labels), "toxicity": lambda d: score_toxicity(d, labels),
    }


@pytest.mark.parametrize("name", ["mix", "exact", "near", "language", "license", "leaks", "quality", "toxicity"])
def test_odd_and_empty_tables(spark, odd, name):
    job = jobs(spark)[name]
    assert job(odd).count() == (0 if name == "leaks" else odd.count())
    assert job(odd.limit(0)).count() == 0


def test_amount_before_is_a_prefix_sum(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.choice([0.0, 0.25, rng.random()]), i, rng.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, p double, i long, n long")
    got = {r.i: r.s for r in amount_before(df, ["g"], "p", "i", "n", "s", rows_per_bin=20).collect()}
    for g, p, i, _ in rows:
        assert got[i] == sum(r[3] for r in rows if r[0] == g and r[1:3] < (p, i))


def test_share_below_is_even_for_clustered_values(spark):
    # Made-up values: most lie close together, a few far away.
    df = spark.range(4000).select(F.when(F.col("id") % 10 == 0, F.col("id") * 1000.0).otherwise(F.rand(1)).alias("v"))
    cuts = df.agg(F.percentile_approx("v", [i / 100 for i in range(101)], 10_000)).first()[0]
    rows = df.select("v", share_below(F.col("v"), cuts).alias("share")).orderBy("v").collect()
    assert all(a.share <= b.share for a, b in itertools.pairwise(rows))
    assert all(abs(r.share - i / 4000) < 0.02 for i, r in enumerate(rows))


def test_mix_reaches_targets_and_reruns_agree(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, words(rng, rng.randint(1, 40)), None, "aaaaaaabbc"[i % 10]) for i in range(900)], "doc_id long, text string, lang string, source string")
    rows = mixed(docs).collect()
    assert sorted(rows) == sorted(mixed(docs.repartition(5)).collect())
    total = sum(r.size for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert targets["c"][1] == 3 * targets["c"][0]  # half of all is more than three times the source
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    assert targets["b"][1] == pytest.approx(min(3 * targets["b"][0], (total - targets["c"][1]) * 2 / 3))
    for source, (_, target) in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 40
    assert all(r.taken <= 3 * r.size for r in rows)


def test_mix_draws_texts_without_letters_by_chance(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("1 2 3").alias("text"), F.lit("a").alias("source"))
    rows = mix_sources(docs, word_count(F.col("text")), letter_share(F.col("text")), share=0.9).collect()
    left = [r.doc_id for r in rows if not r.copies]
    assert len(left) == 200 and abs(sum(left) / 200 - 1000) < 150


def test_exact_groups_keep_the_chosen_id(spark, odd):
    smallest = {r.doc_id: r for r in exact_groups(odd).collect()}
    assert (smallest[4].keep_id, smallest[4].group_size, smallest[4].kept) == (3, 4, False)
    assert (smallest[1].keep_id, smallest[2].kept) == (1, False)  # null counts as empty
    assert {r.keep_id for r in exact_groups(odd, keep="largest").collect() if r.doc_id == 3} == {4}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = words(rng, 80).split()
        for edits in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(80)] = words(rng, 1)
            texts.append(" ".join(copy))
    texts += ["one two", "One  two", "", None, "one two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and both * 100 >= 85 * len(sets[a] | sets[b]):
            part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == part
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_training_sample_is_the_first_by_hash(spark):
    labelled = spark.range(9000).selectExpr("id AS doc_id", "CASE WHEN id % 9 = 0 THEN 'b' WHEN id % 1000 = 1 THEN 'c' ELSE 'a' END AS label")
    texts = labelled.selectExpr("doc_id", "'x' AS text")
    rows = labelled.where("crc32(CAST(doc_id AS STRING)) % 5 != 0").selectExpr("label", "xxhash64(doc_id) AS h", "doc_id").collect()
    for per_label in (1, 50, 5000):
        want = {r.doc_id for name in "abc" for r in sorted(r for r in rows if r.label == name)[:per_label]}
        got = [r.doc_id for r in training_sample(texts, labelled, per_label).collect()]
        assert set(got) == want and len(got) == len(want)


def test_components_of_a_long_chain(spark):
    ids = random.Random(5).sample(range(1000), 40)
    links = spark.createDataFrame([*zip(ids[:30], ids[1:30]), *zip(ids[30:], ids[31:])], "x long, y long")
    got = dict(connected_components(links).collect())
    assert got == {i: min(ids[:30]) if i in ids[:30] else min(ids[30:]) for i in ids}


def test_small_results_are_read_in_few_tasks(spark):
    small = spark.range(0, 3000, 1, 60).where("id % 2 = 0")
    cores = spark.sparkContext.defaultParallelism
    for rows_per_task, tasks in ((100, 15), (10_000, cores), (1, 60)):
        kept = cut_lineage(small, rows_per_task)
        assert kept.rdd.getNumPartitions() == tasks
        assert sorted(r.id for r in kept.collect()) == list(range(0, 3000, 2))
    assert cut_lineage(small.where("id < 0"), 100).count() == 0


def test_near_duplicates_of_few_documents_need_few_tasks(spark):
    rng = random.Random(6)
    base = words(rng, 80)
    docs = spark.createDataFrame([(i, f"{base} {words(rng, i % 5)}") for i in range(40)], "doc_id long, text string")
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    spark.sparkContext.setJobGroup("few documents", "")
    try:
        assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few documents") for s in tracker.getJobInfo(job).stageIds}
    done = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert done < 55 * 50


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's own markers.
    texts = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|turn|>", "<\\\\|", None, "", "<", "|im_end|>", "é😀\n"]
    rows = [(1, i, ["user", "assistant", "assistant", None, "a\nb<|nl|>"][i % 5], t) for i, t in enumerate(texts)] + [(None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    read = {r[0]: r[1] for r in format_chats(table).select("conv_id", parse_chat(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in read[1]] == [(r[2] or "", r[3] or "") for r in rows[:-1]]
    assert [tuple(t) for t in read[None]] == [("", "")]
    digest = {r.conv_id: r for r in chat_digests(table).collect()}[1]
    assert digest.loss_chars == sum(len(r[3] or "") for r in rows if r[2] == "assistant")
    assert chat_digests(table.limit(0)).count() == 0


def test_leaks_with_other_numbers_and_names(spark):
    question = "A shop sells 12 apples to Peter and then Peter gives 12 apples away for 3 kg of sugar from the old market near the river."
    asked = spark.createDataFrame([(7, question)], "item_id long, text string")
    other = question.replace("12", "45").replace("Peter", "Maria").replace("3 kg", "8,5 lb")
    texts = [f"Intro words. {question} More.", other, other.replace("45", "9", 1), "A shop sells apples. " * 9, question[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in benchmark_matches(docs, asked).collect()} == {0, 1}


def test_leaks_with_changed_words_and_parts(spark):
    # Made-up questions of plain words.
    long, short = (words(random.Random(i), n).split() for i, n in ((7, 60), (8, 18)))
    asked = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    changed = [*short[:9], "other", *short[10:]]
    texts = [long[:30], long[20:33], long[20:32], changed, short[:8]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.item_id, r.share) for r in benchmark_matches(docs, asked).collect()}
    assert got == {0: (1, 30 / 60), 1: (1, 13 / 60), 3: (2, 17 / 18)}


def test_leaks_where_different_numbers_become_equal(spark):
    question = "A farmer has 12 old goats in the barn and buys 5 young goats at the fair before the first snow falls."
    asked = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(1, question.replace("12", "7").replace("5", "7"))], "doc_id long, text string")
    assert [(r.doc_id, r.share, r.slots) for r in benchmark_matches(docs, asked).collect()] == [(1, 1.0, 2)]


def test_leaks_of_short_items_and_items_full_of_numbers(spark):
    asked = ["What is the capital of France?", "Add 12, 7, 31, 4, 18 and 9, then take 5.", "?!"]
    texts = [f"Quiz: {asked[0]} Paris.", f"First: {asked[1]}", asked[1].replace("31", "32"), "What is the capital of Spain?", "France"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    assert {tuple(r) for r in benchmark_matches(docs, items).collect()} == {(0, 0, 1.0, 1, 0), (1, 1, 1.0, 1, 0)}


def test_license_places_and_typing_errors(spark):
    texts = ["Under the Apache-License, or CC BY cc by.", "released under the Apachy License", "émit license", "GNU Genral Public Licence v3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_labels(docs).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (9, 3, 2, 7, "apache,cc-by")
    assert (got[1].n_base, got[1].labels) == (0, "apache") and 0.9 < got[1].score < 1
    assert got[2].n_base == 0 and got[3].labels == "gpl"
    for r in scan_licenses(docs).collect():
        for n in r.notices:
            assert re.match(r"(?i)apach|cc|gnu|émit", texts[r.doc_id][n.start : n.end])


def test_lists_as_of_the_fetch(spark):
    entries = spark.createDataFrame([("a.org", True, 10), ("a.org", False, 20), ("A.org", True, 30), ("b.com/x", True, 0), (None, True, 0)], "pattern string, listed boolean, dated long")
    urls = ["http://m.a.org/q", "https://u@b.com:80/x/y?z", "http://b.com/xy", None, "mailto:a.org"]
    rows = [(i, u, t) for i, u in enumerate(urls) for t in (5, 10, 19, 20, 31, None)]
    got = {(r.page_id, r.fetched_at): r.blocked for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string, fetched_at long"), entries).collect()}
    assert {k for k, v in got.items() if v} == {(0, 10), (0, 19), (0, 31)} | {(1, t) for t in (5, 10, 19, 20, 31)}
    assert len(got) == len(rows)


def test_lists_with_capitals_in_paths(spark):
    entries = spark.createDataFrame([("A.org/Wiki", True, 0)], "pattern string, listed boolean, dated long")
    urls = ["http://a.org/Wiki/Page", "http://A.ORG/Wiki", "http://a.org/wiki"]
    captures = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, fetched_at long")
    got = {r.page_id: r.patterns for r in filter_urls(captures, entries).collect()}
    assert got == {0: ["a.org/Wiki"], 1: ["a.org/Wiki"], 2: []}


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up texts: two languages by their letters, a rude word in some, symbols in the bad ones."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(700):
        lang, toxic, good = "xy"[i % 2], i % 3 == 0, i % 5 != 0
        w = words(rng, rng.randint(20, 120), "abcdefgh" if lang == "x" else "mnopqrst").split()
        if toxic:
            for _ in range(3):
                w[rng.randrange(len(w))] = "vuzzik" + rng.choice(["", "er", "ing"])
        rows.append((i, (" " if good else " $$ ").join(w), lang, "s"))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), spark.createDataFrame(labels, LABELS)


def test_models_on_held_out_texts(marked):
    docs, labels = marked
    held = [r for r in identify_languages(docs).collect() if r.held_out]
    assert sum(r.lang_pred == "xy"[r.doc_id % 2] for r in held) >= 0.98 * len(held)
    rows = resample_by_quality(docs, labels).collect()
    assert sum(r.selected for r in rows) == 350 and sorted(r.rank for r in rows) == list(range(700))
    assert not any(r.selected for r in rows if r.doc_id % 5 == 0)


def test_phrases_lie_whole_in_a_window():
    sizes = [0, 5, 32, 33, 48, 49, 200]
    before = np.cumsum([0, *sizes])
    windows, _ = windows_of(before, np.arange(before[-1]), -1)
    phrases = {tuple(w[i : i + 17]) for w in windows.tolist() for i in range(16)}
    for start, size in zip(before.tolist(), sizes):
        assert all(tuple(range(i, i + 17)) in phrases for i in range(start, start + size - 16))


def test_toxicity_on_held_out_texts(marked):
    held = [r for r in score_toxicity(*marked).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held) >= 0.9 * len(held)


def test_drop_rows_keeps_rows_without_id(spark, odd):
    left = drop_rows(odd, spark.createDataFrame([(3,), (None,)], "doc_id long"))
    assert sorted(left.select(F.coalesce("doc_id", F.lit(0))).toPandas().iloc[:, 0]) == [0, 1, 2, 4, 5, 6, 7]
