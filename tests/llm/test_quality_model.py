"""The quality score: features against plain Python, independence of neighbours, calibration."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ordermart.llm import quality_model, textbytes


def made_up_text(seed: int, good: bool) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 60))]
    if not good:  # junk: stutters and signs
        words = [w for word in words for w in ([word, word] if rng.random() < 0.4 else [word + "$$"])]
    return " ".join(words)


def test_features_match_plain_python():
    texts = ["the end", "end the the", "", "a\tbc  de\n", "the", "the", "été été"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    words, again, grams = quality_model.features(np.frombuffer(data, np.uint8), offsets,
                                                 textbytes.SpanHasher(), 1 << 16)
    per_text = lambda found: np.diff(np.searchsorted(found[0], offsets)).tolist()
    assert per_text(words) == [len(t.split()) for t in texts]
    assert per_text(again) == [sum(a == b for a, b in zip(t.split(), t.split()[1:])) for t in texts]
    inner = lambda b: all(c not in b"\t\n " for c in b[1:3])
    assert per_text(grams) == [sum(inner(t.encode()[i:i + 4]) for i in range(len(t.encode()) - 3))
                               for t in texts]


def test_a_score_does_not_depend_on_other_rows(spark):
    texts = ["ends with the", "the start", None, "", "word", "word", *[made_up_text(i, i % 3 > 0) for i in range(40)]]
    model = quality_model.train([t or "" for t in texts], np.arange(len(texts)) % 2)
    rows = list(enumerate(texts))
    scores = []
    for order in (rows, rows[::-1], sorted(rows, key=lambda r: r[0] * 7 % 11)):
        df = spark.createDataFrame([(i, t, 9.0) for i, t in order], "doc_id long, text string, score double")
        got = quality_model.score_documents(df.coalesce(1), model).collect()
        scores.append([s for _, s in sorted((r.doc_id, r.score) for r in got)])
    assert scores[1] == pytest.approx(scores[0], abs=1e-9)
    assert scores[2] == pytest.approx(scores[0], abs=1e-9)


def test_held_out_texts_fall_on_the_right_side(spark):
    rows = [(i, made_up_text(i, i % 7 > 0), int(i % 7 > 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    repeated = docs.unionByName(docs.where("doc_id < 5"))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(1, None), (None, 1)],
                                   "doc_id long, label int")
    model = quality_model.fit(repeated, labels, quality_model.Training(epochs=4))
    got = {r.doc_id: r.score for r in quality_model.score_documents(docs, model).collect()}
    for label in (0, 1):
        held = [got[i] >= 0.3 for i, _, y in rows if i % 3 == 0 and y == label]
        assert np.mean(np.equal(held, label == 1)) >= 0.9


def test_no_labels_give_the_base_rate(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    scored = quality_model.score_documents(docs, quality_model.fit(docs, none)).first()
    assert scored.score == pytest.approx(0.5)
