"""The jobs that report on whole tables of documents, each against plain Python.

All texts, addresses, numbers and turns are made up for the test.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken

from ordermart.llm import queries, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size string, shard string, "
          "start string, spans string, n_words string, kept string, hit string")
CLASHING = ("x",) * 7


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghimnorstuéü", k=rng.randint(1, 8))) for _ in range(n))


ITEMS = [(1, prose(50, 14)), (2, "Just Four Words Here"), (3, None), (10, prose(51, 10)), (11, "")]
PERSONAL = ("mail a.b+c@mail.example.org, no@host, x@a-b.co.uk; 10.0.0.1 and 1.2.3.999 or 1.2.3.4.5 "
            "card 4111 1111 1111 1111 not 4111-1111-1111-1112; call +49 (30) 1234567 or +1 2")


def texts() -> list[str | None]:
    rng = random.Random(4)
    made = [prose(i, rng.randint(1, 150)) for i in range(60)]
    hits = [f"{prose(90, 8)} {ITEMS[0][1].upper()} {prose(91, 8)}", f"... just four WORDS here! {ITEMS[3][1]}",
            f"{ITEMS[0][1][:-1]}"]
    lines = "A menu line\nA menu line\n\nB # * $\n" + "one two three four five six " * 6
    return [None, "", " \n\t ", "same", "same", "same", PERSONAL, f"é {PERSONAL}", lines,
            prose(7, 9000), *hits, *made]


@pytest.fixture(scope="module")
def folder(spark):
    root = f"{spark.sparkContext.getCheckpointDir()}/document-reports"
    sources = ["web", "Books", None, "é", "wiki", "web", "web"]
    rows = [(i * 3 - 5, t, "en", sources[i % 7], len(t or ""), *CLASHING) for i, t in enumerate(texts())]
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "answer\\<|im_start|>"), (1, 2, "user", None),
             (1, 3, "assistant", ""), (2, 1, "assistant", "late"), (2, 0, "system", "early"), (3, 0, None, "x"),
             (4, 0, "user", prose(1, 5000)), (4, 1, "assistant", prose(2, 5000)), (4, 2, "assistant", "more")]
    for name, data, schema in (("documents", rows, SCHEMA), ("benchmark", ITEMS, "item_id long, text string"),
                               ("conversations", turns, "conv_id long, turn long, role string, text string")):
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{root}-empty/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def report(spark, folder, documents, job):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    assert job(spark, f"{folder}-empty").count() == 0
    return rows


def test_shards(spark, folder, documents):
    slots = defaultdict(list)
    for r in report(spark, folder, documents, queries.shard_documents):
        data = (documents[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.law == "key" and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8)) and len(slots) > 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    return sorted(((m.start(), k, m.end(), kind) for k, (kind, (pattern, holds)) in enumerate(kinds.items())
                   for m in re.finditer(pattern, text) if holds(m[0])))


def test_personal_data(spark, folder, documents):
    total = Counter()
    for r in report(spark, folder, documents, queries.find_document_personal_data):
        found = pattern_spans(documents[r.doc_id].text or "")
        counts = Counter(kind for *_, kind in found)
        total += counts
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [counts[k] for k in ("email", "ip", "card", "phone")]
        written = [f"{kind}:{start}:{end}" for start, _, end, kind in found]
        assert r.base_sha256 == sha(",".join(written))
        assert set(written) <= set(r.spans.split(","))
    assert min(total[k] for k in ("email", "ip", "card", "phone")) > 0


def test_line_tokens(spark, folder, documents):
    ranks = queries.token_counts.default_ranks()
    got = defaultdict(list)
    for r in queries.count_line_tokens(spark, folder).collect():
        got[r.doc_id].append((r.section, r.start, r.end, r.n_tokens))
    with open(ranks, "rb") as file:
        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    assert set(got) == set(documents)
    for doc_id, row in documents.items():
        text = row.text or ""
        bounds = [0, *[m.end() for m in re.finditer("\n", text)], len(text)]
        counts = [0] * (len(bounds) - 1)
        at, data = 0, text.encode()
        for token in encoding.encode_ordinary(text):
            first = len(data[:at].decode(errors="ignore"))  # the character in which the token begins
            counts[max(i for i in range(len(counts)) if bounds[i] <= first)] += 1
            at += len(encoding.decode_single_token_bytes(token))
        assert sorted(got[doc_id]) == [(i, a, b, n) for i, (a, b, n) in enumerate(zip(bounds, bounds[1:], counts))]


def test_tokens_of_fields_and_given_sections(spark):
    ranks = token_counts.default_ranks()
    with open(ranks, "rb") as file:
        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    rows = [(1, "A title", None, "The body of it, été"), (2, None, None, None), (3, "", "by no one", ""),
            (3, "", "by no one", "")]
    records = spark.createDataFrame(rows, "field long, title string, author string, body string")
    got = token_counts.count_field_tokens(records, ranks, ["title", "author", "body"], key="field").toDF("id", "name", "n")
    expected = Counter()
    for id, *texts in rows:
        texts = [t or "" for t in texts]
        joined, bounds = "\n".join(texts), [0, len(texts[0]) + 1, len(texts[0] + texts[1]) + 2]
        at = 0
        for token in encoding.encode_ordinary(joined):
            first = len(joined.encode()[:at].decode(errors="ignore"))
            expected[id, ["title", "author", "body"][sum(b <= first for b in bounds) - 1]] += 1
            at += len(encoding.decode_single_token_bytes(token))
    found = Counter()
    for r in got.collect():
        found[r.id, r.name] += r.n
    assert got.count() == 12 and +found == expected

    parts = spark.createDataFrame([(1, "one two three", [0, 4, 4, 99]), (2, "one two", None), (3, None, [5, 7])],
                                  "doc_id long, text string, at array<int>")
    counted = token_counts.count_section_tokens(parts, ranks, "last", sections="at").collect()
    assert [(r.doc_id, r.start, r.end, r.n_tokens) for r in counted] == [
        (1, 0, 4, 1), (1, 4, 4, 0), (1, 4, 13, 2), (1, 13, 13, 0), (2, 0, 7, 2), (3, 0, 0, 0), (3, 0, 0, 0)]


def test_mix(spark, folder, documents):
    size = {i: len(WORD.findall(r.text or "")) for i, r in documents.items()}
    by_source = Counter()
    for i, r in documents.items():
        by_source[r.source] += size[i]
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, left, open_ = {}, float(sum(size.values())), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * by_source[s]}
        for s in full or open_:
            target[s] = 3 * by_source[s] if full else share[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    taken = Counter()
    rows = report(spark, folder, documents, queries.mix_documents)
    for r in rows:
        source = documents[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], by_source[source])
        assert r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    for s in order:  # whole documents are drawn, so a source may be off by its largest one
        assert abs(taken[s] - target[s]) <= max(size[i] for i, r in documents.items() if r.source == s)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.mix_documents(spark, folder).collect()))


def test_benchmark_text(spark, folder, documents):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, text in ITEMS:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    found = 0
    for r in report(spark, folder, documents, queries.find_benchmark_text):
        w, hit, items = words(documents[r.doc_id].text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= owners
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(items), bool(hit))
        assert r.items_sha256 == sha(",".join(sorted(map(str, items))))
        found += bool(hit)
    assert found >= 3


def test_quality_figures(spark, folder, documents):
    for r in report(spark, folder, documents, queries.judge_document_quality):
        text = documents[r.doc_id].text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(repeated), failed)
        assert not (failed and r.kept)


def test_chat_digests(spark, folder):
    turns = defaultdict(list)
    table = spark.read.parquet(f"{folder}/conversations.parquet")
    for r in sorted(table.collect(), key=lambda r: (r.conv_id, r.turn)):
        turns[r.conv_id].append((r.role or "", r.text or ""))
    got = {r.conv_id: r for r in queries.chat_digests(table).collect()}
    assert set(got) == set(turns)
    for conv, said in turns.items():
        loss = "".join(text for role, text in said if role == "assistant")
        row = got[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in said))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    assert queries.chat_digests(table.limit(0)).count() == 0
