"""Repeated passages, spelling variants and routed neighbours against plain versions."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup.llm import repeats, routing, spelling


def plain_runs(words):
    """All runs, by looking at every start and every period."""
    found = set()
    for p in range(1, len(words) // 4 + 1):
        i = p
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - i + p >= max(6, 4 * p):
                found.add((i - p, end - i + p, p))
            i = end + 1
    # A stretch with a period also has its multiples.
    return sorted(r for r in found if not any(o[:2] == r[:2] and o[2] < r[2] for o in found))


def plain_collapse(words):
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_repeats(spark, small_dir):
    dice = random.Random(5)
    made = [None, "", " \n", "one", "a " * 5, "a " * 6, "\ta\x0ba a\na a  a a", "a b a c " * 4, "a a b " * 9 + "a a a a a a a b", "É é " * 4, "A a " * 3]
    # Made-up texts of two or three different words hold runs of all kinds, next to and within each other.
    made += [" ".join(dice.choice("abc"[:dice.choice((2, 3))]) for _ in range(dice.randrange(60))) for _ in range(300)]
    made += [" ".join((dice.choices("abcde", k=dice.randrange(1, 12)) * 20)[:dice.randrange(99)]) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(made)) + [(None, "a " * 7), (3, "one")], "doc_id long, text string").withColumn("runs", F.lit(1))
    table = table.unionByName(spark.read.parquet(f"{small_dir}/documents.parquet").select(F.col("doc_id") + 10_000, "text", F.lit(1).alias("runs")).toDF("doc_id", "text", "runs"))
    expected = Counter()
    for row in table.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        expected[row.doc_id, tuple(plain_runs(words)), plain_collapse(words)] += 1
    found = repeats.collapse_repeats(table)
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()) == expected
    assert repeats.repeat_digests(table.limit(0)).count() == 0


def test_longest_run_and_long_texts(spark):
    # Made-up texts of two million words, in which every word has very many earlier occurrences.
    table = spark.createDataFrame([(1, "x " * 2_000_000), (2, "a a b " * 700_000 + "c"), (3, "b " * 8 + "a " * 8), (4, "a")], "doc_id long, text string")
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in repeats.repeat_digests(table).collect()}
    assert found[1] == (1, 0, 2_000_000, 1, 2_000_000_000)
    assert found[2][1:4] == (0, 2_100_000, 3)
    assert found[3] == (2, 0, 8, 1, 8000)
    assert found[4] == (0, None, None, None, None)


def distance_one(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if distance_one(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(others, key=lambda o: (-counts[o], o)) if others else None for w, others in near.items()}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("symbols", [None, 2, 26])
def test_spelling_variants(spark, symbols):
    dice = random.Random(7)
    counts = {"".join(dice.choices("abcñ😀", k=dice.randrange(1, 6))): dice.choice((1, 2, 5, 10, 60, 400)) for _ in range(300)}
    counts |= {"colour": 900, "color": 100, "colr": 20, "colrs": 4, "unlike": 3, "": 2}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_variants(counts)
    # The empty word has no letter to reduce and stays alone.
    found = set(map(tuple, spelling.spelling_variants(words, symbols=symbols).collect()))
    assert {r for r in found if len(r[0]) > 1} == {r for r in expected if len(r[0]) > 1}
    assert spelling.spelling_variants(words.limit(0), symbols=symbols).count() == 0


def test_counted_words(spark, small_dir):
    odd = [(1, None), (2, ""), (3, "ÀÉîöüx Àéîöüx ÀÉîöüX"), (4, "Ab-Cdefghi cdefghI 123 CDEFGHI"), (4, "cdefghi"), (None, "cdefghi " + "y" * 500_000)]
    docs = (spark.createDataFrame(odd, "doc_id long, text string").withColumn("word", F.lit("x")).withColumn("n", F.lit(1))
            .unionByName(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"), allowMissingColumns=True))
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or "") if len(w) > 5)
    assert {r.word: r.n for r in spelling.count_words(docs, least_count=2).collect()} == {w: n for w, n in expected.items() if n > 1}


def plain_neighbours(rows, queries, k):
    ids = np.array(sorted(rows))
    matrix = np.array([rows[i] + [0.0] * (64 - len(rows[i])) for i in ids])
    for q in queries:
        scores = (matrix * matrix[ids == q][0]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        yield q, [(int(ids[i]), float(scores[i])) for i in best]


@pytest.mark.parametrize(("parts", "block_rows", "least"), [(None, 8192, 0.9), (12, 30, 0.9), (1, 40, 1.0)])
def test_routed_neighbours(spark, small_dir, parts, block_rows, least):
    nan, inf = float("nan"), float("inf")
    # Made-up rows that take no part, a short one, a repeated id, and many copies of one vector, which tie.
    odd = [(-1, None), (-2, [1.0, None]), (-3, [nan]), (-4, [inf]), (None, [1.0]), (-5, []), (-6, [0.0, 0.0]), (-20, [0.5]), (-20, [0.5])]
    odd += [(10_000 + i, [0.25, -0.1, 0.7]) for i in range(150)]
    table = (spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding")
             .unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<float>")).withColumn("id", F.lit(1)).withColumn("part", F.lit(1)))
    vectors = routing.usable_vectors(table)
    rows = {r.id: r.vector for r in vectors.collect()}
    assert {i for i in rows if i < 0} == {-20}
    found = {}
    for r in routing.routed_neighbours(vectors.where("id % 20 = 0"), vectors, 20, parts=parts, block_rows=block_rows).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    expected = dict(plain_neighbours(rows, [i for i in rows if i % 20 == 0], 20))
    assert found.keys() == expected.keys()
    for q, best in expected.items():
        assert len(found[q]) == 20 and found[q] == sorted(found[q], key=lambda r: (-r[1], r[0]))
        hits += len({i for i, _ in found[q]} & {i for i, _ in best})
    assert hits >= least * 20 * len(expected)


def test_few_vectors(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 4)], "id long, vector array<double>")
    assert [(r.query_id, r.vec_id) for r in routing.routed_neighbours(few, few).orderBy("query_id", "rank").collect()] == [
        (1, 3), (1, 2), (2, 3), (2, 1), (3, 2), (3, 1)]
    assert routing.routed_neighbours(few.limit(1), few.limit(1)).count() == 0
    assert routing.routed_neighbours(few, few.limit(0)).count() == 0
    assert routing.routed_neighbours(few.limit(0), few).count() == 0


def test_neighbour_graph_keeps_only_its_edges():
    points = np.random.default_rng(0).standard_normal((8192, 4))
    tracemalloc.start()
    graph = routing.neighbour_graph(points, 10)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert graph.shape == (8192, 10) and most < 100e6
    assert set(graph[5]) == set(np.argsort(-np.where(np.arange(8192) == 5, -np.inf, points @ points[5]))[:10])
