"""Trees learn planted rules; array traversal equals walking each tree."""

import numpy as np
import pytest

from recordmill.llm.quality import STATISTICS, fit_quality, fit_trees, score_quality, statistics


@pytest.fixture(scope="module")
def fitted():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 6))
    y = ((x[:, 0] > 0.3) ^ (x[:, 4] * x[:, 2] > 0)).astype(float)
    return fit_trees(x[:2000], y[:2000]), x[2000:], y[2000:]


def test_held_out_accuracy(fitted):
    trees, x, y = fitted
    assert ((trees.scores(x) > 0.5) == y).mean() > 0.9


def test_scores_equal_a_walk_through_each_tree(fitted):
    trees, x, _ = fitted
    for row in x[:50]:
        total = trees.base
        for feature, above, value in zip(trees.feature, trees.above, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > above[node] else 1)
            total += value[node - len(feature)]
        assert trees.scores(row[None])[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_one_label_only_gives_its_share():
    assert fit_trees(np.ones((5, 2)), np.ones(5)).scores(np.ones((2, 2))) == pytest.approx([1, 1], abs=1e-5)
    assert fit_trees(np.empty((0, 2)), np.empty(0)).scores(np.ones((1, 2))) == pytest.approx([0.5])


@pytest.mark.parametrize("text", [None, b"", b" \n\t", b"a", b"!", "é\n\n你好".encode(), b"x" * 1_000_000])
def test_statistics_of_odd_texts(text):
    found = statistics(text)
    assert len(found) == len(STATISTICS) and np.isfinite(found).all()


def test_commonest_word_is_counted_wherever_it_stands():
    words = [f"w{i}" if i % 2 == 0 else "the" for i in range(100)]
    found = dict(zip(STATISTICS, statistics(" ".join(words).encode())))
    assert (found["commonest word"], found["distinct words"]) == (0.5, 0.51)


def test_documents_with_odd_rows(spark):
    good = [(i, f"This is sentence number {i}. It ends as it should. Then one more follows.", 9) for i in range(60)]
    bad = [(100 + i, f"buy | {i} | now | !!! | " * 5, 9) for i in range(60)]
    odd = [(None, None, 9), (7, "", None), (7, good[7][1], 9)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, score int")
    docs = docs.withColumns({"_id": docs.score, "_label": docs.score})
    labels = [(i, int(i < 100)) for i, _, _ in good[:40] + bad[:40]] + [(None, 1), (1, None), (999, 1), (1, 1)]
    trees = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = score_quality(docs, trees).collect()
    assert len(got) == len(docs.collect())
    for r in got:
        assert 0 <= r.score <= 1
        if r.text and r.doc_id is not None:
            assert (r.score > 0.5) == (r.doc_id < 100)
    assert score_quality(docs.limit(0), trees).count() == 0
