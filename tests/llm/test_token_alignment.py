"""Token alignment against a byte-by-byte comparison, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ordermart.llm import token_alignment

PIECES = ["The ", "answer", " is", "  ", "\n\n", "42", "é", "漢字", "\U0001f389", "\t", "x" * 40, "<s>", "</s>",
          "<|endoftext|>", "don't", " internationalization", ".", "...", "\x00", "▁"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    texts = ["".join(rng.choices(PIECES[:-1], k=rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "has ▁ in it", "same words", "same words", " " * 12_000 + "x", "漢字" * 3000, *texts]


@pytest.fixture(scope="module")
def encoders():
    byte_file, piece_file = token_alignment.default_files()
    with open(byte_file) as a, open(piece_file, "rb") as b:
        return token_alignment.ByteEncoder(a.read()), token_alignment.PieceEncoder(b.read())


def spans(encoder, ids):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + len(encoder.tokens[i])))
        at = out[-1][2]
    return out


def brute_force(text, encoders):
    """Ids, groups as text, and all pairs of tokens that overlap."""
    if not text:
        return [], [], "", []
    byte, piece = encoders
    a = byte.library.encode(" " + text, add_special_tokens=False).ids
    b = piece.model.encode(text)
    whole = (" " + text).encode()
    if any(b"".join(e.tokens[i] for i in ids) != whole for e, ids in ((byte, a), (piece, b))):
        return [], [], "", []
    a, b = spans(byte, a), spans(piece, b)
    groups, low = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        inside = [[str(i) for i, s, e in x if low <= s and e <= end] for x in (a, b)]
        groups.append(",".join(inside[0]) + "|" + ",".join(inside[1]))
        low = end
    links, first = [], 0
    for i, s, e in a:
        while b[first][2] <= s:
            first += 1
        k = first
        while k < len(b) and b[k][1] < e:
            links.append((i, b[k][0]))
            k += 1
    return a, b, ";".join(groups), links


@pytest.mark.parametrize("frequent", [0, 50, 10**6])
def test_alignment_and_support_match_brute_force(spark, encoders, frequent):
    texts = made_up_texts()
    texts[7] = texts[7][:400]  # the comparison is slow
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row long")
    path = f"{spark.sparkContext.getCheckpointDir()}/aligned-{frequent}"
    token_alignment.align_tokens(docs, *token_alignment.default_files()).write.parquet(path)
    aligned = spark.read.parquet(path)
    support = {r.row: r for r in token_alignment.link_support(aligned, frequent).collect()}
    got = Counter()
    for r in aligned.collect():
        s = support.get(r.row)
        got[(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups,
             s.n_best if s else 0, s.count_sum if s else 0)] += 1

    truth = [brute_force(t, encoders) for t in texts]
    held = Counter(pair for *_, links in truth for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = Counter(
        (i // 2, len(a), len(b), groups.count("|"), len(links), groups,
         sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))
        for i, (a, b, groups, links) in enumerate(truth))
    assert got == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = f"{spark.sparkContext.getCheckpointDir()}/aligned-nothing"
    token_alignment.align_tokens(docs, *token_alignment.default_files()).write.parquet(path)
    assert token_alignment.link_support(spark.read.parquet(path)).count() == 0
