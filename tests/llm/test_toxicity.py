"""Categories of toxic texts.  The abusive texts are made up for the test."""

from __future__ import annotations

import numpy as np

from roadwatch.llm import toxicity


def test_categories_in_every_language(spark):
    rows = [
        ("You IDIOT, this is trash", 1, 1, 1),
        ("Du Lügner!", 1, 1, 0),
        ("Quel menteur dégoûtant", 1, 1, 1),
        ("eso es basura", 1, 0, 1),
        ("zzyx qwob", 1, None, None),
        (None, 1, None, None),
        ("take out the trash", 0, 0, 0),
        ("idiotic", None, 0, 0),
    ]
    found = toxicity.with_categories(spark.createDataFrame([r[:2] for r in rows], "text string, toxic int"))
    assert [tuple(r) for r in found.select("text", "toxic", "insult", "contempt").collect()] == rows


def test_unknown_marks_teach_nothing():
    """A word seen only where the category is unknown is no evidence against it."""
    texts = ["bad word"] * 30 + ["good day"] * 30 + ["strange thing"] * 30
    features = [toxicity.text_features(text) for text in texts]
    known = np.array([1.0] * 30 + [0.0] * 30 + [np.nan] * 30)
    toxic = np.array([1.0] * 30 + [0.0] * 30 + [1.0] * 30)
    chain = toxicity.fit(features, {"insult": known, "toxic": toxic})
    bad, good, strange = chain.predict([features[0], features[30], features[60]])
    assert bad[0] > 0.9 and good[0] < 0.1 and good[0] < strange[0] < bad[0]
    assert bad[1] > 0.9 and good[1] < 0.1 and strange[1] > 0.9
