"""The stages of the corpus pipeline keep clean documents and drop what they should."""

import os

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Small tables made up for the test: clean texts, copies, a shared passage, a benchmark item and junk."""
    rng = np.random.default_rng(12)
    words = np.array([f"{a}{b}" for a in "bdfglmnprst" for b in ("a", "er", "ion", "ou", "ent")])
    prose = lambda n: " ".join(rng.choice(words, n)) + "."
    shared, item = prose(150), prose(40)
    texts = {i: ". ".join(prose(12) for _ in range(20)) for i in range(60)}
    texts |= {100 + i: texts[i] for i in range(5)}
    texts |= {200 + i: prose(150) + "\n" + shared + "\n" + prose(150) for i in range(3)}
    for first, n in ((210, 51), (220, 50)):
        passage = " ".join(rng.choice(words[words != "ba"], n))
        texts |= {first + i: f"{prose(150)}\n({passage}{end}\n{prose(150)}" for i, end in enumerate([")", ".", " -"])}
    texts |= {300: prose(200) + item, 301: None}
    texts |= {400 + i: f"buy ### {i} | now | !!! | $$$ " * 20 for i in range(60)}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 400), 0) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, shared


def test_each_stage(spark, tables):
    path, shared = tables
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        kept.append({r.doc_id: r for r in docs.collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good, single, cut, clean = kept
    assert not [i for i in good if i >= 400] and set(range(60)) <= set(good)
    assert set(good) - set(single) == set(range(100, 105))
    assert set(cut) == set(single) and set(cut) - set(clean) == {300}
    for i in range(200, 203):
        assert shared in single[i].text and shared[5:-5] not in cut[i].text and len(cut[i].text) == cut[i].n_chars
    assert all(cut[i].text == single[i].text for i in [*range(60), *range(220, 223)])
    for i in range(210, 213):
        assert len(single[i].text.split("\n")[1].split()) in (51, 52) and len(cut[i].text.split("\n")[1]) <= 3


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_whole_run(spark, data_root, size):
    pieces = corpus_pipeline.run(spark, os.path.join(data_root, size))
    assert pieces.count() > 0
