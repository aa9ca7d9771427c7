"""The network's gradients are right and it learns to tell alphabets apart."""

import numpy as np
import pytest

from recordmill.llm.language import fit_language, predict_language, train

ALPHABETS = {"aa": "abcde fgh", "bb": "hgfed cbz", "cc": "éèàç êabc"}


def made(rng, lang: str, n: int) -> str:
    """Invented text in an invented language."""
    return "".join(rng.choice(list(ALPHABETS[lang]), n))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = train(rng.integers(97, 100, (4, 48)).astype(np.uint8), np.array([0, 1, 0, 1]), ["a", "b"], size=3, steps=1, lanes=2)
    reader, text = model.forward, rng.integers(97, 100, (6, 2)).astype(np.uint8)
    reader.enter, reader.again = reader.enter.astype(np.float64), reader.again.astype(np.float64)
    slope = rng.normal(size=(6, 3, 2))
    enter, again = reader.back(text, reader.run(text, keep=True)[1], slope)
    for array, gradient, at in [(reader.enter, enter, (i, 98)) for i in range(9)] + [(reader.again, again, (i, 1)) for i in range(9)]:
        value, losses = array[at], []
        for step in (1e-2, -1e-2):
            array[at] = value + step
            losses.append((reader.run(text)[0] * slope).sum())
        array[at] = value
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.02, abs=2e-3)


def test_held_out_texts_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(lang, made(rng, lang, int(rng.integers(10, 400))), 1) for lang in ALPHABETS for _ in range(60)]
    odd = [("aa", None, 1), ("aa", "", 1), ("aa", "12 !?", 1), (None, made(rng, "cc", 90_000), 1)]
    docs = spark.createDataFrame(rows + odd, "lang string, text string, score int")
    model = fit_language(docs)
    assert model.languages == ["aa", "bb", "cc"]
    fresh = [(lang, made(rng, lang, 100), 1) for lang in ALPHABETS for _ in range(30)]
    got = predict_language(spark.createDataFrame(fresh + odd, docs.schema), model).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.lang_pred == r.lang for r in got[:90]]) > 0.95
    assert [r.lang_pred for r in got[90:]] == ["und", "und", "und", "cc"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    model = fit_language(docs)
    assert [(r.lang_pred, r.score) for r in predict_language(docs, model).collect()] == [("und", 0.0)]
    assert predict_language(docs.limit(0), model).count() == 0
