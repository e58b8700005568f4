"""Whitening, quality scores and spelling variants, on small made-up rows."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from vinecast.llm import quality, spelling, whitening

INF = float("inf")


@pytest.mark.parametrize(("size", "wanted", "guard"), [(24, 6, 3), (5, 32, 16)])
def test_whitening_equals_a_full_decomposition(spark, monkeypatch, size, wanted, guard):
    monkeypatch.setattr(whitening.leading_components, "__defaults__", (guard, *whitening.leading_components.__defaults__[1:]))
    rng = np.random.default_rng(5)
    vectors = 1000 + rng.standard_normal((300, size)) * np.linspace(1, 3, size)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [None] * size, [float("nan")] * size, [INF] * size]
    rows += [(None, vectors[3].tolist(), "x")] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string"), wanted).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[3:4]]))
    apart = x - x.mean(0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(x))
    values, axes = values[::-1][:wanted], axes[:, ::-1][:, :wanted]
    known = found[found.vec_id.notna()].sort_values(["vec_id", "component"])
    got = known.whitened.to_numpy().reshape(300, -1)
    exact = apart[:300] @ axes / np.sqrt(values)
    assert np.allclose(got * np.sign((got * exact).sum(0)), exact, atol=1e-9)
    assert np.allclose(known.explained[:got.shape[1]], values / np.trace(apart.T @ apart / len(x)))
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    assert [int(d) for d in known.deviation[::got.shape[1]]] == [sum((301 * v - s) ** 2 for v, s in zip(row, sums)) for row in whole[:300]]
    assert (found.n == 301).all() and found.identity_error.max() < 1e-12 and len(found) == 301 * min(size, wanted)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_spread_have_no_components(spark, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert whitening.whitened_vectors(rows).count() == 0


def test_huge_sums_stay_exact(spark):
    values = [2.0**36, -(2.0**36), 3.0]
    found = whitening.whitened_vectors(spark.createDataFrame([(i, [v]) for i, v in enumerate(values)], "vec_id long, embedding array<double>"))
    whole = [int(64 * v) for v in values]
    assert {r.vec_id: int(r.deviation) for r in found.collect()} == {i: (3 * v - sum(whole)) ** 2 for i, v in enumerate(whole)}


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(2)
    words = ["vine", "oak", "soil", "hail", "press", "cellar", "must", "yeast", "grape", "sun"]
    good = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(60)]
    # Junk made up for the test: shouting, and words said over and over.
    bad = [t.upper() + "!!" for t in good[:15]] + [" ".join(w for w in t.split() for _ in range(4)) for t in good[15:30]]
    rows = [(i, t, 1, "old") for i, t in enumerate(good)] + [(100 + i, t, 0, "old") for i, t in enumerate(bad)]
    return rows


def test_quality_of_unseen_texts(spark, rated):
    documents = spark.createDataFrame([(i, t, s) for i, t, _, s in rated] + [(500, None, "old"), (501, " \n", "old"), (501, "sun " * 50000, "old")],
                                      "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in rated] + [(500, 1), (7, None), (None, 0)], "doc_id long, quality int")
    model = quality.train(documents.where("doc_id % 3 <> 0"), labels)
    found = quality.with_quality(documents, model).collect()
    truth = {i: q for i, _, q, _ in rated}
    assert all((r.score >= quality.GOOD) == truth[r.doc_id] for r in found if r.doc_id in truth)
    assert [r.score for r in found if r.text in (None, " \n")] == [model.share] * 2
    assert next(r.score for r in found if r.text and r.text.startswith("sun sun sun sun sun")) < quality.GOOD


def test_quality_without_labels_is_open(spark, rated):
    documents = spark.createDataFrame([(i, t) for i, t, *_ in rated[:3]], "doc_id long, text string")
    model = quality.train(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.with_quality(documents, model).collect()] == [0.5] * 3
    assert quality.with_quality(documents.limit(0), model).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "abcdefghé"])
def test_variants_equal_all_pairs(spark, letters):
    rng = random.Random(1)
    base = ["".join(rng.choices(letters, k=rng.randint(7, 9))) for _ in range(60)]
    words = base * 2 + base[:6] * 30 + base[:2] * 400
    for word in base[:30] * 3:
        at = rng.randrange(len(word))
        words += [rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                              word[:at] + rng.choice(letters) + word[at + 1:]])] * 2
    rng.shuffle(words)
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in [*words, None, "once more", "short", "short"]], "word string, n int")).collect()
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7}
    near = {w: [o for o in counts if one_apart(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    assert {tuple(r) for r in found} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len(found) == len(counts) and any(form.values())


def test_words_are_whole_runs_of_letters(spark):
    rows = [(1, "Vineyards ÉTÉsoleil short x1cellars2 vineyards"), (None, "barrels\nbarrels"), (2, None), (3, ""), (4, "grapes " * 30000 + "pressing")]
    found = spelling.word_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.word for r in found) == sorted(["vineyards", "ÉtÉsoleil", "cellars", "vineyards", "barrels", "barrels", "pressing"])
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_reports_cover_every_row(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").toPandas()
    found = quality.score_quality(spark, sf001).toPandas().set_index("doc_id")
    assert sorted(found.index) == sorted(documents.doc_id)
    assert all(held == (zlib.crc32(str(i).encode()) % 5 == 0) for i, held in found.held_out.items())
    assert ((found.score >= quality.GOOD) == found.predicted).all()
    assert whitening.whitened_embeddings(spark, sf001).schema["deviation"].dataType.simpleString() == "bigint"
