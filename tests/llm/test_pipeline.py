"""The corpus pipeline, stage by stage and as a whole, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, _id string, _slot int, copies string, dropped int"
ITEM = "Which of the seven old bridges over the river was built before the great flood and still carries the road to the northern market"


def text(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def near_copy(words):
    words = words.split()
    return " ".join([*words[:30], "other", *words[31:]])


def insulted(seed):
    words = text(seed).split()
    for i in (5, 25, 45):
        words[i] = "vuzzik"
    return " ".join(words)


# Clean documents, then one of each kind that has to go, with the id of the stage that drops it.
CLEAN = {i: text(i) for i in range(10)}
COPY, NEAR, LEAK = {20: CLEAN[1]}, {21: near_copy(CLEAN[2])}, {22: f"{text(22, 20)} {ITEM} {text(23, 20)}"}
ODD = [(None, None), (None, CLEAN[3]), (30, None), (31, ""), (32, " \n "), (33, "!?"), (34, text(34, 40_000))]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "ab"[(i or 0) % 2], f"id{i}", 7, "mine", None) for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    rude = [(i, text(i) if i % 2 else insulted(i)) for i in range(1000, 1400)]
    docs = documents(spark, [*CLEAN.items(), *COPY.items(), *NEAR.items(), *LEAK.items(), *ODD, *rude])
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, 1, 1 - i % 2) for i, _ in rude], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def kept(spark, folder, name, rows):
    docs = documents(spark, rows)
    left = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert left.columns[: len(docs.columns)] == docs.columns
    assert left.select(docs.columns).exceptAll(docs).isEmpty()
    return sorted((r.doc_id for r in left.collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize("name, dropped", [("exact duplicates", COPY), ("near duplicates", {**COPY, **NEAR}), ("benchmark leaks", LEAK)])
def test_a_stage_drops_only_its_own(spark, folder, name, dropped):
    rows = [*CLEAN.items(), *COPY.items(), *NEAR.items(), *LEAK.items()]
    assert kept(spark, folder, name, rows) == sorted({i for i, _ in rows} - set(dropped))


@pytest.mark.parametrize("name", ["exact duplicates", "near duplicates", "benchmark leaks", "source mix"])
def test_a_stage_takes_odd_rows_and_empty_tables(spark, folder, name):
    left = kept(spark, folder, name, [*ODD, (40, CLEAN[4]), (40, CLEAN[4])])
    if name == "exact duplicates":  # Of the rows without text the first stays, and of repeated rows one.
        assert left == [30, 32, 33, 34, 40, None, None]
    elif name != "source mix":
        assert left == [30, 31, 32, 33, 34, 40, 40, None, None]
    assert kept(spark, folder, name, []) == []


def test_the_whole_pipeline(spark, folder):
    docs = corpus_pipeline.run(spark, folder)
    rows = docs.collect()
    assert docs.columns == [*documents(spark, []).columns, "_copies"]
    assert all(r.copies == "mine" and r._id == f"id{r.doc_id}" and r._copies > 0 for r in rows)
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert not {20, 21, 22, 30, 31} & set(ids) and len(ids) == len(set(ids))
    rude = [i for i in ids if i >= 1000]
    assert sum(i % 2 for i in rude) >= 0.9 * len(rude) > 0
