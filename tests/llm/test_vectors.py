"""Hard negatives and vector codes against plain brute-force versions, on made-up vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carefabric.llm import hard_negatives, jobs, vector_codes
from carefabric.llm.vectors import packed

SCHEMA = "vec_id long, label int, embedding array<float>, cell string, others string"


def table(spark, rows):
    """Vectors with extra columns named like working columns."""
    return spark.createDataFrame([(i, label, vector, "x", "y") for i, label, vector in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with equal ones, rows that can't be used and labels that are missing."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[k % 12] + rng.normal(size=6) * 0.2).round(2).tolist() for k in range(600)]
    good = [(k, int(k * 7 % 5), v) for k, v in enumerate(vectors)] + [(1000 + k, 1, vectors[3]) for k in range(40)]
    bad = [(None, 1, vectors[0]), (700, 1, None), (710, 2, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (720, 2, [math.nan] + [0.0] * 5),
           (730, 2, [math.inf] + [0.0] * 5), (740, 3, []), (750, 3, [1.0, 2.0]), (760, None, vectors[5])]
    return good, bad


def usable(rows, scale):
    good, _ = rows
    matrix = np.floor(np.array([v for _, _, v in good], dtype=np.float32).astype(float) * scale).astype(np.int64)
    return np.array([i for i, _, _ in good]), np.array([label for _, label, _ in good]), matrix


@pytest.mark.parametrize("block_rows", [1 << 13, 50])
def test_hard_negatives_match_all_scores(spark, rows, block_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 5 if block_rows == 50 else 1 << 16)
    ids, labels, vectors = usable(rows, 256)
    expected = set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        others = [k for k in order if labels[k] != labels[a]]
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fitting = [n for n in others if 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]][:3]
            expected |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fitting, 1)}
    found = hard_negatives.mine(table(spark, rows[0] + rows[1]), F.col("vec_id") % 50 == 0).collect()
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_search_ends_early_and_is_exact():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 4)) * 1000
    vectors = np.floor(centres[np.arange(20_000) % 8] + rng.normal(size=(20_000, 4)) * 5)
    books = tuple(hard_negatives.fit_codebook(vectors[:500, h:h + 2], 8) for h in (0, 2))
    first, second = (hard_negatives.nearest_entries(vectors[:, h:h + 2], b) for h, b in zip((0, 2), books))
    block = hard_negatives.Block(pa.table({"vec_id": np.arange(20_000), "label": np.zeros(20_000, dtype=int), "vector": packed(vectors.astype(np.int32)),
                                           "cell": (first * len(books[1]) + second).astype(np.int32)}), books)
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            scored.append(key)
            return np.asarray(self)[key]

    block.vectors = block.vectors.view(Counted)
    block.exact_below = 0
    anchor = vectors[9]
    [(ids, scores)] = block.best(anchor, np.ones(20_000, dtype=bool), [b[0] for b in block.half_bounds(anchor[None])], [(-np.inf, np.inf)], 5)
    every = vectors @ anchor
    order = np.lexsort((np.arange(20_000), -every))[:5]
    assert ids.tolist() == order.tolist() and scores.tolist() == every[order].tolist()
    assert sum(s.stop - s.start for s in scored) < 10_000


def test_vector_codes_match_full_rescans(spark, rows, tmp_path):
    ids, labels, vectors = usable(rows, 1024)
    order = np.argsort(ids, kind="stable")
    expected, error, entries = [], 0, []
    for part in np.split(vectors, [1, 3, 4], axis=1):
        book = part[order][:256].copy()
        for step in range(5):
            distances = ((part[:, None] - book[None]) ** 2).sum(2)
            codes = distances.argmin(1)
            for k in set(codes) if step < 4 else ():
                book[k] = part[codes == k].sum(0) // (codes == k).sum()
        expected.append(codes)
        error = error + distances.min(1)
        entries += book.ravel().tolist()
    good, bad = rows
    # A row without label takes part here.
    coded, books = vector_codes.compress(table(spark, good + [b for b in bad if b[0] != 760]))
    assert sorted((r["vec_id"], tuple(r["codes"]), r["error"]) for r in coded.collect()) == sorted(
        zip(ids.tolist(), zip(*(c.tolist() for c in expected)), error.tolist()))
    assert [int(x) for book in books.books for x in book.ravel()] == entries
    near = vector_codes.reconstruct(np.stack(expected, 1), books)
    assert np.abs(near - vectors / 1024).max() < 0.6

    table(spark, good + bad).write.parquet(str(tmp_path / "embeddings.parquet"))
    listed = jobs.vector_code_table(spark, str(tmp_path)).collect()
    assert len(listed) == len(good) + 1 and len({r["codebooks_sha256"] for r in listed}) == 1
    per_label = {}
    with_label = {i: label for i, label, _ in good + bad}
    for r in listed:
        per_label[with_label[r["vec_id"]]] = per_label.get(with_label[r["vec_id"]], 0) + r["error"]
    assert all(r["label_error"] == per_label[with_label[r["vec_id"]]] for r in listed)


def test_tables_without_usable_vectors_give_no_rows(spark, rows):
    for unusable in ([], rows[1][1:6]):
        assert hard_negatives.mine(table(spark, unusable), F.lit(True)).count() == 0
        assert vector_codes.compress(table(spark, unusable))[0].count() == 0
    assert hard_negatives.mine(table(spark, rows[0][:20]), F.lit(None).cast("boolean")).count() == 0
