"""The corpus operators on small tables built here; all texts are made up for the tests."""

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendspark.llm import decontaminate, fingerprints, language, licenses, line_dedup, mixing, near_dedup, quality, toxicity
from lendspark.llm import token_lengths
from lendspark.llm.shingles import shingle_sets
from lendspark.llm.tables import connected_components

SCHEMA = "doc_id long, text string, source string, digest string, size string"


def prose(seed, n, letters="abcdefghijklmnop"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    """Rows of (id, text, source) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], SCHEMA)


def edited(text, seed, share):
    draw, words = random.Random(seed), text.split(" ")
    for at in draw.sample(range(len(words)), int(share * len(words))):
        words[at] = "zz" + str(at)
    return " ".join(words)


def word_sets(text, width):
    words = [w for w in (text or "").lower().replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


ODD = [(900, None, None), (901, "", "a"), (902, " \t\n ", "b"), (903, "one", "a"), (903, "one", "a"), (None, "two words", "b")]


def test_shingle_sets_match_python_sets():
    texts = [prose(i, i % 9) + ("\n\tA  b" if i % 3 else "") for i in range(40)] + [None, "", "ÄÖ ß x y z " * 5]
    sizes = [len(s) for s in shingle_sets(pa.array(texts), 4)]
    assert sizes == [len(word_sets(t, 4)) for t in texts]


def test_components_join_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def test_near_duplicates_match_all_pairs(spark):
    rows = [(i, prose(i, 60), "a") for i in range(30)]
    rows += [(100 + i, edited(rows[i % 5][1], i, 0.02 * (i % 4)), "a") for i in range(40)] + ODD
    result = near_dedup.near_duplicates(table(spark, rows), width=4).collect()
    assert len(result) == len(rows)
    keys = [i for i, _, _ in rows if i is not None]
    sets = {i: word_sets(t, 4) for i, t, _ in rows}
    label = {i: i for i in keys}
    for a, b in combinations(sorted(label), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((label[a], label[b]), reverse=True)
            label = {k: new if v == old else v for k, v in label.items()}
    assert {r.doc_id: r.component_id for r in result if r.doc_id is not None} == label
    assert all(r.kept == (r.doc_id == r.component_id) for r in result if r.doc_id is not None)
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_lines_that_repeat_or_nearly_repeat_stay_once(spark):
    line = prose(1, 30)
    rows = [(1, f"{line}\n\n{prose(2, 20)}", "a"), (2, f"{prose(3, 20)}\n{edited(line, 5, 0.04)}", "a"),
            (3, f"  {line.upper()}  \n{prose(4, 20)}\n{prose(4, 20)}", "a"), *ODD]
    result = {r.doc_id: r for r in line_dedup.deduplicated(table(spark, rows)).collect()}
    assert result[1].text == rows[0][1] and result[1].removed_lines == 0
    assert result[2].text == prose(3, 20) and result[3].text == prose(4, 20) and result[3].removed_lines == 2
    assert result[900].text is None and result[901].text == "" and result[903].text == "one"
    assert line_dedup.deduplicated(table(spark, [])).count() == 0


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    rows = [(i, prose(i, draw.randint(0, 60)), draw.choice("aaaaabcd")) for i in range(600)] + ODD
    docs = table(spark, rows)
    size = mixing.word_count(F.col("text"))
    targets = mixing.source_targets(docs.select("source", size.alias("size")))
    expected, weights = {}, {}
    totals = {r.source: r.source_size for r in targets.collect()}
    for i, source in enumerate(sorted(totals, key=lambda s: (s is None, s or ""))):
        weights[source] = (3, 1, 2)[i % 3]
    open_, left = set(totals), 1.5 * sum(totals.values())
    while open_:  # reshare what is above the limit until nothing is
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * totals[s]}
        for s in full or open_:
            expected[s] = 2 * totals[s] if full else weights[s] * level
            left -= expected[s]
        open_ -= full or open_
    assert {r.source: pytest.approx(r.target) for r in targets.collect()} == expected
    mixed = mixing.with_copies(docs, targets, size)
    result = mixed.collect()
    assert len(result) == len(rows) and all(0 <= r.copies <= 2 for r in result)
    for source, target in expected.items():
        assert abs(sum(r["size"] * r.copies for r in result if r.source == source) - target) <= 60 + 0.05 * target
    assert sorted(map(str, result)) == sorted(map(str, mixed.collect()))
    none = table(spark, [])
    assert mixing.with_copies(none, mixing.source_targets(none.select("source", size.alias("size"))), size).count() == 0


def test_fingerprints_follow_the_text(spark):
    rows = [(i, "\n".join(prose(100 * i + k, 12) + "." for k in range(i % 7)), "a") for i in range(50)]
    rows += [(60, rows[5][1], "a"), (61, None, "a"), (62, "é" * 7, "a")]
    result = sorted(fingerprints.fingerprints(table(spark, rows)).collect(), key=lambda r: r.doc_id)
    texts = [t or "" for _, t, _ in rows]
    assert [r.n_chars for r in result] == [len(t) for t in texts]
    for i, r in enumerate(result):
        after, half = texts[(i + 1) % len(texts)], len(texts[i]) // 2
        changed = texts[i][: len(texts[i]) - half] + after[:half]
        assert r.edited_fingerprint == fingerprints.merkle(changed)[0] and r.fingerprint == fingerprints.merkle(texts[i])[0]
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1) == (changed == texts[i])
    assert result[5].fingerprint == result[50].fingerprint
    assert fingerprints.fingerprints(table(spark, [])).count() == 0


def test_token_lengths_answer_every_limit(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(i, prose(i, i % 13), "a") for i in range(60)] + ODD
    with open(ranks, "rb") as file:
        encode = token_lengths._encoding(file.read()).encode_ordinary
    lengths = [len(encode(t or "")) for _, t, _ in rows]
    histogram = token_lengths.length_histogram(table(spark, rows), ranks)
    for r in histogram.collect():
        assert r.documents == lengths.count(r.length) and r.longer == sum(n > r.length for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
    for r in token_lengths.totals_at(histogram, [5, 17, 10_000]).collect():
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths)
    assert token_lengths.length_histogram(table(spark, []), ranks).count() == 0
    long = prose(9, 300)
    piece, token_lengths.PIECE = token_lengths.PIECE, 100
    try:
        assert token_lengths._length(encode, long) == len(encode(long))
    finally:
        token_lengths.PIECE = piece


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_passages_with_few_edits_are_found(spark):
    items = [(i, prose(1000 + i, 25)) for i in range(20)] + [(50, "short"), (51, None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows, expected = list(ODD), set()
    for i in range(60):
        item, passage = items[i % 20], items[i % 20][1]
        draw = random.Random(i)
        for _ in range(i // 5):  # edits of single characters, more and more of them
            at = draw.randrange(len(passage))
            passage = passage[:at] + draw.choice(["", "q", passage[at] + "q"]) + passage[at + 1 :]
        text = f"{prose(i, 30)}\n{passage.upper() if i % 2 else passage} {prose(i + 500, 30)}"
        rows.append((i, text, "a"))
        if edit_distance_inside(item[1], text.lower().replace("\n", " ")) <= decontaminate.edit_budget(len(item[1])):
            expected.add((i, item[0]))
    docs = table(spark, rows + [(200 + i, prose(i + 7000, 80), "a") for i in range(50)])
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == expected and len(expected) > 30
    clean = {r.doc_id for r in decontaminate.without_passages(docs, benchmark).select("doc_id").collect()}
    assert clean == {r.doc_id for r in docs.collect()} - {i for i, _ in expected}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    alphabets = {"xa": "abcdefgh", "xb": "efghijkl", "xc": "ijklmnop"}
    learn = spark.createDataFrame([(prose(i, 40, letters), lang) for lang, letters in alphabets.items() for i in range(20)]
                                  + [(None, "xa"), ("text", None)], "text string, lang string")
    asked = {100 * k + i: prose(9000 + i, 20, letters) for k, letters in enumerate(alphabets.values()) for i in range(20)}
    model = language.fit_language(learn)
    rows = [(i, t, "a") for i, t in asked.items()] + [(900, None, "a"), (901, "12 34 ½ ² ③ Ⅳ", "a")]
    result = {r.doc_id: r for r in language.with_language(table(spark, rows), model).collect()}
    assert np.mean([result[i].lang_pred == list(alphabets)[i // 100] for i in asked]) >= 0.95
    assert result[900].lang_pred == result[901].lang_pred == "und"
    assert language.with_language(table(spark, rows[:2]), language.fit_language(learn.limit(0))).first().lang_pred == "und"


def test_toxicity_ignores_which_group_is_named(spark):
    draw = random.Random(1)
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        group = "muslim" if bad and i % 8 == 0 else draw.choice(["christian", "hindu", ""])
        rows.append((f"{prose(i, 20)} {'grumblefoot' if bad else ''} {group}", int(bad)))
    learn = spark.createDataFrame([*rows, ("unlabelled", None)], "text string, toxic int")
    asked = table(spark, [(1, prose(7, 20) + " Muslim neighbours", "a"), (2, prose(8, 20) + " GRUMBLEFOOT!!", "a"), *ODD])
    fair, plain = toxicity.fit_toxicity(learn, tie=5.0), toxicity.fit_toxicity(learn, tie=0.0)
    scores = {r.doc_id: r for r in toxicity.with_toxicity(asked, fair).collect()}
    before = {r.doc_id: r.score for r in toxicity.with_toxicity(asked, plain).collect()}
    assert scores[1].score < before[1] and scores[1].predicted == 0 and scores[2].predicted == 1
    assert scores[900].score == scores[901].score and scores[900].predicted == 0
    assert {r.doc_id for r in toxicity.without_toxic(asked, fair).collect()} == {r.doc_id for r in asked.collect()} - {2}
    assert toxicity.with_toxicity(asked, toxicity.fit_toxicity(learn.limit(0))).count() == asked.count()


def test_quality_of_held_out_pages(spark):
    def page(i):
        good = i % 3 > 0
        return (i, prose(i, 60) if good else "## ".join([prose(i, 3).upper()] * 15), f"s{i % 4}", "x", int(good))

    pages = [page(i) for i in range(400)]
    sample = spark.createDataFrame([(*p[:4], p[4] if p[0] % 2 else None) for p in pages[:300]],
                                   "doc_id long, text string, source string, lang string, quality int")
    asked = spark.createDataFrame([p[:4] for p in pages[300:]] + [(900, None, None, None)],
                                  "doc_id long, text string, source string, lang string")
    scores = {r.doc_id: r.score for r in quality.with_quality(asked, quality.fit_quality(sample)).collect()}
    assert np.mean([(scores[p[0]] > 0.5) == bool(p[4]) for p in pages[300:]]) >= 0.95 and 0 <= scores[900] <= 1
    assert quality.fit_quality(sample.limit(0)) is None
    assert quality.with_quality(asked, None).first().score == 0.5


def test_license_notices_name_the_template_and_the_differences(spark):
    apache = licenses.TEMPLATES["Apache-2.0"]
    rows = [(1, prose(1, 20) + "\nReleased under the MIT License.\n" + prose(2, 9), "a"),
            (2, apache.replace("governing", "ruling"), "a"), (3, prose(3, 30) + " license", "a"), *ODD]
    found = {r.doc_id: r for r in licenses.license_notices(table(spark, rows)).collect()}
    assert set(found) == {1, 2} and found[1].license == "MIT" and found[2].license == "Apache-2.0"
    assert rows[0][1][found[1].start : found[1].end] == "Released under the MIT License."
    assert found[2].added_words == ["ruling"] and found[2].missing_words == ["governing"]


def test_near_duplicates_are_found_among_many_that_share_a_template(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 8)  # as deep as with many more documents
    template = prose(78, 75)
    texts = [f"{template} {prose(i + 5000, 25)}" for i in range(300)]
    rows = [(i, text, "a") for i, text in enumerate(texts + [text[: text.rindex(" ", 0, -40)] + " zz" * 5 for text in texts])]
    result = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table(spark, rows), width=4).collect()}
    assert all(result[i] == i for i in range(300))
    assert sum(result[300 + i] == i for i in range(300)) >= 0.98 * 300


def character_likeness(a, b):
    a, b = ({x[i : i + 5] for i in range(len(x) - 4)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_lines_with_one_wrong_letter_count_as_similar(spark):
    lines = [prose(i + 40, 14) for i in range(40)]
    wrong = [line[: len(line) // 2] + "z" + line[len(line) // 2 + 1 :] for line in lines]
    pairs = [(a, b) for a, b in zip(lines, wrong) if character_likeness(a, b) >= 0.8]
    rows = [(i, a, "a") for i, (a, _) in enumerate(pairs)] + [(100 + i, b, "a") for i, (_, b) in enumerate(pairs)]
    result = {r.doc_id: r.removed_lines for r in line_dedup.deduplicated(table(spark, rows)).collect()}
    assert len(pairs) > 20 and result == {i: int(i >= 100) for i, _, _ in rows}


def test_similar_lines_are_found_among_many_that_share_a_template(spark):
    template = prose(77, 16)
    lines = [f"{template} {prose(i + 3000, 10)}" for i in range(1500)]
    copies = [line[:-2] + "zz" for line in lines]
    rows = [(i, line, "a") for i, line in enumerate(lines + copies)]
    result = {r.doc_id: r.removed_lines for r in line_dedup.deduplicated(table(spark, rows)).collect()}
    assert sum(result[i] for i in range(1500)) == 0
    assert sum(result[i] for i in range(1500, 3000)) >= 0.99 * 1500


def test_license_notices_inside_longer_lines(spark):
    short, apache = "Licensed under the Apache License, Version 2.0", licenses.TEMPLATES["Apache-2.0"]
    rows = [(1, f"Copyright 2020 The Android Authors. {short}.", "a"), (2, f"{prose(1, 90)}. {short}. {prose(2, 90)}", "a"),
            (3, f"{prose(3, 560)} {apache} {prose(4, 700)} Released under the MIT License. {prose(5, 9)}", "a"),
            (4, f"{prose(6, 30)} under the terms of the license {prose(7, 30)}", "a")]
    found = [(r.doc_id, r.license, rows[r.doc_id - 1][1][r.start : r.end])
             for r in licenses.license_notices(table(spark, rows)).orderBy("doc_id", "start").collect()]
    assert found == [(1, "Apache-2.0", short), (2, "Apache-2.0", short), (3, "Apache-2.0", apache[:-1]),
                     (3, "MIT", "Released under the MIT License")]


def test_a_passage_is_found_whatever_else_is_searched_for():
    short, item = (prose(i, 60).replace(" ", "")[:n] for i, n in ((1, 87), (2, 100)))
    passage = list(item)
    for at in range(9, 80, 10):  # eight edits, far enough apart to spoil most
        passage[at] = "#"
    texts = pa.array([f"{'. ' * 80}{''.join(passage)}{' .' * 80}"])
    alone, both = (decontaminate.Passages(items) for items in ([(1, item)], [(0, short), (1, item)]))
    assert [f[1] for f in alone.find(texts)] == [0] and [f[1] for f in both.find(texts)] == [1]
    assert [f[:2] for f in both.find(pa.array([short]))] == [(0, 0)]
