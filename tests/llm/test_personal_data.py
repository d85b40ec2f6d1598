"""The random field for personal data, on passages made up for the test."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from ordermart.llm import personal_data as personal


@pytest.fixture(scope="module")
def field():
    return personal.SpanField().learn(personal.made_up_runs())


def test_finds_each_kind_in_unseen_passages(field):
    right, found, truth = Counter(), Counter(), Counter()
    for before, text, spans in personal.made_up_runs(400, seed=99):
        words = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
        got = field.best(text, words, before)
        found.update(k for *_, k in got)
        truth.update(k for *_, k in spans)
        right.update(k for *_, k in set(got) & set(spans))
        assert all(personal.passes_luhn("".join(filter(str.isdigit, text[a:b]))) for a, b, k in got if k == "card")
    for kind in personal.KINDS:
        print(kind, "precision", right[kind] / found[kind], "recall", right[kind] / truth[kind])
        assert right[kind] >= 0.9 * found[kind] and right[kind] >= 0.9 * truth[kind], kind


def test_the_best_reading_is_the_best_of_all(field):
    text = "4111 1111 1111 1111 212-555-0147 7"
    words = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
    ending = field.segments(text, words, "call")

    def readings(end, follow):
        """(score, spans) of every way to cut the first ``end`` words, before a segment of kind ``follow``."""
        if end == 0:
            return [(field._after(follow, "") if follow is not None else 0.0, [])]
        out = []
        for i, _, kind, span, features in ending[end - 1]:
            own = field._score(kind, features) + (field._after(follow, kind) if follow is not None else 0.0)
            out += [(own + score, spans + ([span] if span else [])) for score, spans in readings(i, kind)]
        return out

    every = readings(len(words), None)
    best = max(every, key=lambda r: r[0])
    assert math.isfinite(best[0]) and field.best(text, words, "call") == best[1]


def test_common_shapes_and_plain_numbers(field):
    spans = lambda text: [(text[a:b], k) for a, b, k in personal.find_spans(text, field)[1]]
    key = "123e4567-e89b-12d3-a456-426614174000"
    assert spans(f"id {key} ok") == [(key, "secret")]
    assert spans("call 212-555-0147 now") == [("212-555-0147", "phone")]
    for plain in ("order 4111111111111112 paid", "in 2018 we sold 4,200 units", "on 2018-03-12 at 10", ""):
        assert spans(plain) == []


def test_null_repeated_and_empty_tables(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (3, "a@b.org " * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r.doc_id, len(r.fixed), len(r.spans)) for r in personal.find_personal_data(docs).collect())
    assert got == [(1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 5000, 5000)]
    assert personal.find_personal_data(docs.limit(0)).count() == 0
