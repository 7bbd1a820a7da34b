import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from splitlens.llm import jobs
from splitlens.llm.links import components
from splitlens.llm.shingle_join import band_count, near_duplicates
from splitlens.llm.top_products import scaled_floor, top_products
from splitlens.llm.vector_links import near_duplicate_vectors, nearest_cells, unit_vectors
from tests.llm.tables import by_id, documents, empty

VECTOR = "vec_id long, embedding array<float>, label int"


def word_runs(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def reach(ids, linked) -> dict:
    """The smallest id that each one reaches over the linked pairs."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def check_links(rows: dict, ids, linked, links="n_links") -> None:
    wanted, counts = reach(ids, linked), dict.fromkeys(ids, 0)
    for a, b in linked:
        counts[a] += 1
        counts[b] += 1
    assert {i: r[links] for i, r in rows.items()} == counts
    assert {i: r["component_id"] for i, r in rows.items()} == wanted
    assert all(r["kept"] == (r["component_id"] == i) for i, r in rows.items())


def test_near_duplicates_match_all_pairs(spark, odd):
    docs = jobs.table(spark, odd, "documents").dropDuplicates(["doc_id"])
    sets = {d.doc_id: word_runs(d.text) for d in docs.collect()}
    linked = [
        (a, b)
        for a, b in itertools.combinations(sorted(sets), 2)
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    assert len(linked) > 20
    check_links(by_id(near_duplicates(docs)), sets, linked)


def test_large_group_of_near_copies(spark):
    """1,300 texts that differ in one of 60 words: three blocks of one group; plus odd rows."""
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:-1] + [f"end{i}"]) for i in range(1300)]
    rows = [*enumerate(texts), (2000, texts[7]), (2001, "other words of no group"), (2002, None), (2003, " \n"), (None, texts[0])]
    found = by_id(near_duplicates(documents(spark, [*rows, (2001, "other words of no group")])))
    assert {found[i].n_links for i in range(1300)} == {1300} and found[2000].class_id == 7
    assert {found[i].component_id for i in [*range(1300), 2000]} == {0}
    assert all(found[i].n_links == 0 and found[i].kept for i in (2001, 2002, 2003)) and None not in found
    assert near_duplicates(empty(spark)).count() == 0 and band_count(0.8, 4, 0.999) == 14


def test_components_of_a_long_chain(spark):
    ids = list(range(500))
    random.Random(4).shuffle(ids)
    pairs = spark.createDataFrame([*zip(ids, ids[1:], strict=False), (900, 901), (901, 901)], "id long, root long")
    found = {r.id: r.component for r in components(pairs).collect()}
    assert found == dict.fromkeys(ids, 0) | {900: 900, 901: 900}


def clustered(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of which a third are near copies of a few centres; cosines lie on both sides of 0.93."""
    r = np.random.default_rng(seed)
    x = r.standard_normal((n, 32))
    x[: n // 3] = x[r.integers(0, 6, n // 3)] + 0.2 * r.standard_normal((n // 3, 32))
    return x.astype(np.float32), r.integers(0, 2, n)


def test_vector_links_match_all_pairs(spark):
    x, label = clustered(1500, 1)
    x[40] = x[41]
    label[40] = label[41]
    rows = [(i, v.tolist(), int(b)) for i, (v, b) in enumerate(zip(x, label, strict=True))]
    bad = [(5000, None, 1), (5001, [0.0] * 32, 1), (5002, [float("nan")] * 32, 1), (5003, rows[40][1], None), (5004, [None] * 32, 0), (5005, [], 0)]
    found = by_id(near_duplicate_vectors(spark.createDataFrame(rows + bad, VECTOR), leaf_rows=150), "vec_id")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = np.triu((unit @ unit.T >= 0.93) & (label[:, None] == label[None, :]), 1)
    wanted = linked.sum(0) + linked.sum(1)
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= wanted).all() and got.sum() >= 0.99 * wanted.sum() > 1000
    reached = reach(range(len(x)), np.argwhere(linked).tolist())
    assert np.mean([found[i].component_id == reached[i] for i in range(len(x))]) > 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in bad)
    assert near_duplicate_vectors(spark.createDataFrame([], VECTOR)).count() == 0


def test_vectors_meet_in_few_cells():
    """Of many cells a vector is compared in a few, and yet meets nearly all vectors with a cosine of 0.93."""
    r = np.random.default_rng(3)
    pivots, x, y = (unit_vectors(r.standard_normal((n, 64))) for n in (64, 5000, 5000))
    across = unit_vectors(y - (x * y).sum(axis=1, keepdims=True) * x)
    home, near = nearest_cells(x, pivots, 0.93, 0.35)
    other, near_other = nearest_cells(0.93 * x + np.sqrt(1 - 0.93**2) * across, pivots, 0.93, 0.35)
    i = np.arange(5000)
    assert near.sum() < 6 * 5000 and np.mean(near[i, other] | near_other[i, home]) > 0.99
    _, all_near = nearest_cells(x, pivots, 0.93, 1)
    assert all_near[i, other].mean() > 0.99


def test_large_cell_of_near_copies(spark):
    """2,000 near copies among others: one cell, compared in blocks, which find every pair."""
    r = np.random.default_rng(4)
    x = r.standard_normal((3000, 16)).astype(np.float32)
    x[:2000] = x[0] + 0.05 * r.standard_normal((2000, 16))
    rows = [(i, v.tolist(), 3) for i, v in enumerate(x)]
    found = by_id(near_duplicate_vectors(spark.createDataFrame(rows, VECTOR), leaf_rows=100), "vec_id")
    assert {(found[i].n_links, found[i].component_id) for i in range(2000)} == {(1999, 0)}


def test_top_products_are_exact(spark, odd):
    """Against all products, for embeddings and for lengths that differ much, with ties."""
    r = np.random.default_rng(2)
    made = [(i, (v * s).tolist(), 0) for i, (v, s) in enumerate(zip(r.standard_normal((900, 8)), r.pareto(1, 900), strict=True))]
    made += [(1000 + i, made[i][1], 0) for i in range(40)]
    for rows in (made, [tuple(x) for x in jobs.table(spark, odd, "embeddings").select("vec_id", "embedding", "label").collect()]):
        good = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
        table = spark.createDataFrame([x for x in rows if x[0] in good], VECTOR)
        found = top_products(table.select("vec_id", scaled_floor("embedding").alias("vector")), table.vec_id % 20 == 0)
        got = sorted(map(tuple, found.collect()))
        wanted = []
        for q in sorted(x for x in good if x % 20 == 0):
            scores = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:20]
            wanted += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
        assert len(wanted) > 300 and got == wanted
    few = spark.createDataFrame([(0, [1]), (0, [1]), (3, [2]), (None, [9]), (20, None)], "vec_id long, vector array<long>")
    assert {tuple(x) for x in top_products(few, few.vec_id % 20 == 0).collect()} >= {(0, 1, 3, 2)}
    assert top_products(few.limit(0), few.vec_id % 20 == 0).count() == 0


def test_jobs_over_small_tables(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job, table in ((jobs.duplicate_vectors, "embeddings"), (jobs.duplicate_documents, "documents")):
        assert job(spark, data).count() == jobs.table(spark, data, table).count()
    assert jobs.top_inner_products(spark, data).count() > 0


def test_vectors_of_several_lengths(spark):
    """Copies are found and products ranked among vectors of each length."""
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.1, 0.0], 1), (4, [2.0, 0.2, 0.0], 1), (5, [0.0, 1.0, 0.0], 1), (6, [3.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = by_id(near_duplicate_vectors(vectors), "vec_id")
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}
    top = top_products(vectors.select("vec_id", scaled_floor("embedding").alias("vector")), F.col("vec_id").isin(1, 3, 6)).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in top) == [(1, 1, 2), (3, 1, 4), (3, 2, 5)]
