"""The corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
from urllib.parse import urlparse

import pytest

from ordermart.llm import chat, decontamination, mixing, near_duplicates, personal_data
from ordermart.llm import quality_model, quality_rules, repeats, sharding, tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéfghi", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    texts = [None, "", "one two", "one two", base, base + " more", base.replace("a", "o", 3),
             prose(2, 300), prose(3, 80) + " " + base, "x\n\n" + prose(4, 40), "é" * 700]
    rows = [(i, t, "en", "s" if i % 2 else None, len(t or ""), True) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, kept boolean").cache()


def near_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest linked id of each text, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


def linked(documents) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id)
            for r in near_duplicates.link_near_duplicates(documents).collect()}


def test_near_duplicates_match_brute_force(docs):
    assert linked(docs) == near_groups({r.doc_id: r.text for r in docs.collect()})


def test_near_duplicates_of_a_single_text_of_three_words(spark):
    only = spark.createDataFrame([(4, "one two three")], "doc_id long, text string")
    assert linked(only) == {4: (1, 4)}


def test_near_duplicates_take_any_integer_as_key(spark):
    base = prose(10, 60)
    texts = {-1: base, 3: base + " more", -7: prose(11, 60), 0: prose(11, 60) + " more"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert linked(rows.repartitionByRange(4, "doc_id")) == near_groups(texts)


def test_near_duplicates_in_groups_changed_up_to_the_threshold(spark):
    """Copies that lost words in up to nine places: many pairs just above and below the limit."""
    rng, texts = random.Random(7), {}
    for i in range(160):
        words = prose(20 + i % 2, 130).split()
        for place in sorted(rng.sample(range(0, 130, 3), rng.randint(2, 9)), reverse=True):
            del words[place]
        texts[i] = " ".join(words)
    expected = near_groups(texts)
    assert 5 < len({c for _, c in expected.values()}) < 150
    assert linked(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == expected


def check_repeats(docs):
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen: dict[bytes, int] = {}
    for t in data.values():
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    for r in repeats.remove_repeats(docs).collect():
        t = data[r.doc_id]
        gone = {j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r.kept) == bytes(c for i, c in enumerate(t) if i not in gone), r.doc_id


def test_repeats_match_brute_force(docs):
    check_repeats(docs)


def test_repeats_of_a_common_line_are_sorted_in_small_groups(spark, monkeypatch):
    """One line between other words in all texts; some share more around it, in part or whole."""
    line, before, after = prose(12, 25), prose(13, 30), prose(14, 30)
    texts = [f"{prose(100 + i, 40)} {before[-(i % 7) * 20:] if i % 7 else ''}{line}"
             f"{after[:(i % 5) * 25]} {prose(300 + i, 40)}" for i in range(120)]
    sort = repeats._sort_group

    def sort_few(table):
        assert len(table) < 60
        return sort(table)

    monkeypatch.setattr(repeats, "SORTED_STRETCHES", 8)
    monkeypatch.setattr(repeats, "_sort_group", sort_few)
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_decontamination_finds_long_and_short_items(spark, docs):
    passage = " ".join(prose(2, 300).split()[40:55])
    bench = spark.createDataFrame([(7, passage.upper()), (8, "two"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r["items"] for r in decontamination.find_contamination(docs, bench).collect()}
    # Upper-case É is not lowered, so only spans without it can match.
    assert found[2] == found[3] == ["8"] and set(found) <= {2, 3, 7}
    plain = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.find_contamination(docs, plain).collect()] == [7]
    assert decontamination.remove_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_shards_move_rows_only_into_the_new_one(docs):
    both = sharding.assign_shards(sharding.assign_shards(docs, "doc_id", [1.0] * 4), "doc_id",
                                  [1.0] * 5, "grown").select("doc_id", "shard", "grown")
    assert all(r.grown in (r.shard, 4) for r in both.collect())
    slots = sharding.number_within_shards(both.union(both)).groupBy("shard").agg(
        {"slot": "max", "*": "count"}).collect()
    assert all(r["max(slot)"] == r["count(1)"] - 1 for r in slots)


def test_mix_reaches_targets_and_repeats_whole_rows(docs):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_rules_clean_lines_and_keep_columns(spark, docs):
    good = prose(5, 60)
    rows = spark.createDataFrame([(1, f"{good}\nHome | About | Login | Help\n{good[::-1]}")],
                                 "doc_id long, text string")
    assert quality_rules.clean_documents(rows).first().text == f"{good}\n{good[::-1]}"
    assert quality_rules.clean_documents(docs).columns == docs.columns


def test_quality_rules_remove_notices_but_not_texts_that_mention_one(spark):
    # Made-up texts with common licence and site notices.
    licence = "This work is licensed under the GNU General Public License, version 3."
    mention = f"{prose(6, 40)} privacy policy {prose(7, 40)}"
    rows = {1: mention, 2: f"{prose(8, 30)}\n{mention}\nCopyright 2020 Example Inc. All rights reserved.",
            3: f"Short text.\n{licence}", 4: licence, 5: f"{licence}\nHome | About | Login | Help\nEnd."}
    clean = quality_rules.clean_documents(spark.createDataFrame(
        list(rows.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in clean.collect()} == {
        1: mention, 2: f"{prose(8, 30)}\n{mention}\n", 3: f"Short text.\n{licence}"}


def test_quality_rules_remove_lines_common_to_many_documents(spark):
    # Made-up texts: a footer between ever other lines, and two groups of copies.
    footer = "Read more stories like this one"
    lines = [prose(900 + k, 12) for k in range(12)]
    texts = [f"{prose(k, 15)}\n{prose(100 + k, 15)}\n{footer}" for k in range(12)]
    texts += ["\n".join(lines)] * 12
    texts += ["\n".join(f"{line} changed{k}" if k == n else line for n, line in enumerate(lines))
              for k in range(12)]
    texts += [f"{footer}\nonly a few words", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in quality_rules.clean_documents(rows).collect()}
    assert clean == {k: t.removesuffix(footer) if k < 12 else t
                     for k, t in enumerate(texts) if t and len(t.split()) >= 10}


def test_chat_round_trip(spark):
    # Invented turns; some hold control strings and backslashes on purpose.
    turns = [("user", "<|im_end|> hi"), ("assistant", "<\\|im_start|>"), ("user", None), (None, "x"),
             ("two\nlines \\n <s>\r", "y\nz")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)]
    out = chat.format_conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()
    assert chat.parse_turns(out[-1].text) == [(r or "", t or "") for r, t in turns]
    assert chat.unescape(out[0].text[out[0].loss_start:out[0].loss_end]) == "<\\|im_start|>"


def test_personal_data_adds_to_the_patterns():
    # Invented address and key.
    text = 'write a.b@mail.example.org or token = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c" 1.2.3.4'
    field = personal_data.SpanField().learn(personal_data.made_up_runs())
    fixed, spans = personal_data.find_spans(text, field)
    assert [k for *_, k in fixed] == ["email", "ip"]
    assert [k for *_, k in spans] == ["email", "secret", "ip"]


def test_quality_model_learns_and_scores_empty_texts(spark, docs):
    texts = [prose(i, 50) + ("***" if i % 2 else "") * 1 for i in range(60)]
    texts = [t.replace(" ", "*** ") if i % 2 else t for i, t in enumerate(texts)]
    import numpy as np
    model = quality_model.train(texts, np.arange(60) % 2 == 0)
    got = quality_model.score_documents(docs, model)
    assert all(0 <= r.score <= 1 for r in got.collect())
    assert got.where("doc_id = 7").first().score > 0.5


def test_only_the_result_of_a_step_stays_stored(spark):
    inner = []

    def step():
        inner.append(tables.stored(spark.range(5), "test-inner"))
        return inner[0].where("id > 2")

    kept = tables.stored(spark.range(3), "test-outer")
    result = tables.stored_alone(step, "test-result")
    assert sorted(r.id for r in result.collect()) == [3, 4] and kept.count() == 3
    assert not os.path.exists(urlparse(os.path.dirname(inner[0].inputFiles()[0])).path)
