"""Nearest vectors, whitening and collocations against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from boxstream.llm.bit_planes import cross_products
from boxstream.llm.collocations import collocations
from boxstream.llm.nearest import build_index, search_index
from boxstream.llm.phrase_index import PhraseIndex
from boxstream.llm.whitening import fit_whitening, identity_error, whiten, whitened_components

VECTORS = "vec_id long, embedding array<float>, score string, ids string"
ODD = [(1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [1.0, None]), (5, [float("-inf"), 1.0]), (None, [1.0, 2.0]),
       (6, [1.0, 2.0]), (6, [1.0, 2.0]), (7, [1.0, 2.0]), (8, [-0.0, 1.0]), (9, [0.0, 1.0]), (10, [3.0]), (11, [])]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTORS)


def nearest(df, k=20, **index):
    queries = df.withColumnRenamed("vec_id", "query_id")
    return search_index(build_index(df, k, **index), queries, k)


def by_query(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.vec_id, r.score))
    return found


def test_nearest_of_odd_vectors(spark):
    got = by_query(nearest(vectors(spark, ODD)).collect())
    assert got == {
        6: [(7, 5.0), (10, 3.0), (8, 2.0), (9, 2.0)], 7: [(6, 5.0), (10, 3.0), (8, 2.0), (9, 2.0)],
        8: [(6, 2.0), (7, 2.0), (9, 1.0), (10, 0.0)], 9: [(6, 2.0), (7, 2.0), (8, 1.0), (10, 0.0)],
        10: [(6, 3.0), (7, 3.0), (8, 0.0), (9, 0.0)],
    }
    assert nearest(vectors(spark, [])).count() == 0


def test_nearest_finds_nine_in_ten_over_several_shards(spark):
    """Vectors of many lengths, a third of them equal."""
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(1500, 24)) * rng.uniform(0.2, 3, (1500, 1))).astype(np.float32)
    points[::3] = points[0]
    df = vectors(spark, [(i, p.tolist()) for i, p in enumerate(points)])
    index = build_index(df, k=10, shard_rows=400)
    assert index.select("shard").distinct().count() == 4
    queries = df.where("vec_id % 7 = 0").selectExpr("vec_id AS query_id", "embedding")
    exact = points.astype(np.float64)
    hits = total = 0
    for query, found in by_query(search_index(index, queries, k=10).collect()).items():
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        assert len(found) == 10 and all(abs(s - scores[i]) < 1e-9 for i, s in found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        hits += len({i for i, _ in found} & set(best))
        total += 10
    assert total == 2150 and hits >= 0.9 * total


@pytest.mark.parametrize("low, high, shape", [(-9, 99, (130, 5)), (7, 8, (3, 2)), (-(2**52), 2**52, (70, 3)), (0, 2, (8200, 3)), (0, 5, (0, 4))])
def test_cross_products_are_exact(low, high, shape):
    table = np.random.default_rng(2).integers(low, high, shape)
    whole = table.astype(object)
    assert cross_products(table).tolist() == [[sum(whole[:, i] * whole[:, j]) for j in range(shape[1])] for i in range(shape[1])]


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) / 5).astype(np.float32)
    df = vectors(spark, [(i, p.tolist()) for i, p in enumerate(points)] + [(500, None), (501, [1.0, None])]).repartition(3)
    whole = np.floor(1024 * points.astype(np.float64)).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    model = fit_whitening(df, components=4)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    rows = {r.vec_id: r for r in whiten(df, model).collect()}
    assert sorted(rows) == list(range(400))
    want = (whole - whole.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([rows[i].whitened for i in range(400)]), np.abs(want))
    sums = whole.sum(0)
    assert all(rows[i].deviation == sum((400 * int(x) - int(s)) ** 2 for x, s in zip(whole[i], sums)) for i in rows)
    assert identity_error(whiten(df, model)) < 1e-9


def test_whitening_of_odd_vectors(spark):
    rows = whitened_components(vectors(spark, ODD)).collect()
    assert Counter(r.vec_id for r in rows) == {2: 2, None: 2, 6: 4, 7: 2, 8: 2, 9: 2, 10: 2, 11: 2}
    assert {r.n for r in rows} == {9} and max(r.identity_error for r in rows) < 1e-9
    flat = whitened_components(vectors(spark, [(1, [1.0, 5.0]), (2, [2.0, 5.0])])).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened), r.explained) for r in flat) == [(1, 1, 1, 1), (1, 2, 0, 0), (2, 1, 1, 1), (2, 2, 0, 0)]
    assert whitened_components(vectors(spark, [(1, None)])).count() == whitened_components(vectors(spark, [])).count() == 0


@pytest.mark.parametrize("longest", [2, 3, 4, 6])
def test_phrase_index_reads_every_phrase(longest):
    rng = np.random.default_rng(longest)
    for size in (0, 1, 40, 300):
        text = np.concatenate([[0], rng.integers(0, 4, size), [0]]).astype(np.int32)
        index = PhraseIndex(text, longest)
        phrases = index.single_words()
        for n in range(1, longest + 1):
            runs = Counter(tuple(text[i : i + n].tolist()) for i in range(len(text) - n + 1))
            got = [(tuple(text[a : a + n].tolist()), c) for a, c in zip(phrases.at, phrases.counts)]
            assert sorted(got) == sorted((r, c) for r, c in runs.items() if 0 not in r)
            phrases = index.extend(phrases) if n < longest else phrases


def brute_force(rows, longest, least, within, top):
    counts, total, longer, found = Counter(), Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, p), a in candidates.items():
        for part in {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}:
            longer[lang, part] = max(longer[lang, part], a)
    for (lang, p), a in candidates.items():
        if not 0 < a * within <= 100 * longer[lang, p]:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, i + 1, p.decode(), -a, x, y, total[lang], -s) for lang, f in found.items() for i, (s, a, p, x, y) in enumerate(sorted(f)[:top]))


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_brute_force(spark, monkeypatch, longest):
    rng = random.Random(4)
    words = ["New", "york", "É", "é", "the", "of", "a\x00b", "city,", "end.", "x\ty", "!", "\r\n"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "EN", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("New York " * 3000, "en"), ("?" * 50, "de")] + [rows[0]] * 3
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(3)
    got = sorted(tuple(r) for r in collocations(df, longest, least=5, top=15).collect())
    assert got == brute_force(rows, longest, 5, 50, 15)
    assert collocations(df.limit(0)).count() == 0


def test_shards_end_between_pieces(monkeypatch):
    from boxstream.llm import collocations as module

    monkeypatch.setattr(module, "SHARD_BYTES", 10)
    texts = ["one two, three", "", "four five six seven eight nine ten. eleven", "x", "a,b,c,d,e,f,g,h,i,j"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    cuts = list(module._shards(data, offsets))
    assert cuts[0][0] == 0 and cuts[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(cuts, cuts[1:]))
    assert all(end in offsets or module.PIECE_ENDS[data[end - 1]] for _, end in cuts)
