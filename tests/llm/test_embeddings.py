"""Links of near vectors, against the cosines of all pairs."""

import numpy as np
import pytest

from recordmill.llm import embeddings
from recordmill.llm.embeddings import near_vectors
from tests.llm.test_simhash import groups


@pytest.mark.parametrize("tile", [4096, 3])
def test_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rng = np.random.default_rng(10)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base[:20], 6, 0) + rng.normal(size=(120, 16)) * 0.08
    x = np.concatenate([base, near, np.repeat(base[:1], 30, 0), 1e-3 * base[5:8]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 1.0]]
    rows = [(1000 + i, v.tolist(), 0) for i, v in enumerate(x)] + [(i, v, 0) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)) + 1000
    count = np.bincount(links.ravel(), minlength=1000 + len(x))
    found, want = sum(r.n_links for r in got.values()), count.sum()
    assert all(got[i].n_links <= count[i] for i in range(1000, len(count)))
    assert 0.97 * want <= found <= want
    root = groups(range(1000, len(count)), links.tolist())
    assert np.mean([got[i].component_id == root[i] for i in root]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    for i in range(len(odd)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(5, [1.0, 2.0]), (5, [1.0, 2.0]), (9, [2.0, 4.0]), (None, [1.0, 2.0]), (None, [-1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(df).collect() if r.component_id)
    assert got == [(0, 3, 5, False), (5, 3, 5, True), (5, 3, 5, True), (9, 3, 5, False)]
    assert near_vectors(df.limit(0)).count() == 0
