"""Token encoding, fill-in-the-middle and source comparison against plain Python; all texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.llm import byte_bpe, divergence, fill_in_middle
from lendspark.llm.token_lengths import SPLIT

SIGNS = ["a", "the", "b", "'s", "'ll", " ", " ", "  ", "\n", "\t", "\r\n", "　", "\x1c", "\x85", "é", "€", "😀", "日本", "1", "٣", "!", "…", "<P>"]
BLANK = " \t\n\v\f\r"


def texts(n, seed=0, longest=40):
    draw = random.Random(seed)
    return ["".join(draw.choices(SIGNS, k=draw.randint(0, longest))) for _ in range(n)]


def rows(spark, values):
    """Documents with ids, and with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in values], "doc_id long, text string, id string, form string, tokens string")


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_file):
    tiktoken = pytest.importorskip("tiktoken")
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_spans(encoding, text):
    """First and last character of each token, from its bytes."""
    owner = [k for k, c in enumerate(text) for _ in c.encode()]
    at, spans = 0, []
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        spans.append((owner[at], owner[at + size - 1] + 1))
        at += size
    return spans


def test_tokens_and_offsets_match_another_encoder(spark, ranks_file, reference, monkeypatch):
    values = [*enumerate(texts(300)), (900, None), (None, "two words"), (7, "again"), (7, "again"), (901, "word " * 3000)]
    done = byte_bpe.encoded(rows(spark, values), ranks_file)
    found = sorted((r.doc_id is None, r.doc_id, r.n_tokens, bytes(r.tokens), [*zip(r.starts, r.ends)], r.inner_starts) for r in done.collect())
    wanted = []
    for i, text in values:
        ids, spans = reference.encode_ordinary(text or ""), token_spans(reference, text or "")
        inner = sum(b[0] < a[1] for a, b in zip(spans, spans[1:]))
        wanted.append((i is None, i, len(ids), np.array(ids, "<u4").tobytes(), spans, inner))
    assert found == sorted(wanted)
    back = {(r.doc_id, r.text) for r in byte_bpe.decoded(done, ranks_file).collect()}
    assert back == {(i, t or "") for i, t in values}
    assert byte_bpe.encoded(rows(spark, []), ranks_file).count() == 0


def test_long_texts_are_cut_where_tokens_never_join(ranks_file, reference, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(byte_bpe, "PIECE", 100)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 50)
    values = [*texts(20, seed=1, longest=2000), "x" * 1000]
    encoder = byte_bpe._Encoder(byte_bpe.build_tokenizer(byte_bpe.read_ranks(ranks_file)))
    done = byte_bpe._encoded(encoder, pa.array(range(len(values))), values)
    for k, text in enumerate(values):
        assert np.frombuffer(done.column("tokens")[k].as_py(), "<u4").tolist() == reference.encode_ordinary(text)
        assert [*zip(done.column("starts")[k].as_py(), done.column("ends")[k].as_py())] == token_spans(reference, text)


def test_windows_that_cut_a_character_decode_the_rest(spark, ranks_file, reference):
    ids = np.array(reference.encode_ordinary("a😀b"), "<u4")
    assert len(ids) > 3
    windows = [(1, ids.tobytes()), (2, ids[2:].tobytes()), (3, b""), (4, None), (5, np.array([10**6], "<u4").tobytes())]
    found = {r.doc_id: r for r in byte_bpe.decoded(spark.createDataFrame(windows, "doc_id long, tokens binary"), ranks_file).collect()}
    assert found[1].text == "a😀b" and found[2].text.endswith("b") and found[2].text.startswith("�")
    assert found[3].text == "" and found[4].text is None and found[5].text == "�"


def digest(text):
    return [int(hashlib.sha256(text.encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]


@pytest.mark.parametrize("by_words", [True, False])
def test_texts_rearranged_for_filling_in_match_plain_python(spark, by_words):
    values = [*enumerate(texts(400, seed=2)), (900, None), (901, " \n "), (None, "one two three"), (5, "same id"), (5, "same id")]
    done = fill_in_middle.fill_in_middle(rows(spark, values), by_words=by_words)
    done = done.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form")))
    wanted = []
    for i, text in values:
        text = text or ""
        units = re.findall(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+", text) if by_words else [*text]
        a, b, c, d = digest(f"42:{'' if i is None else i}")
        a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        form = "plain" if not text or "<P>" in text or c % 100 >= 50 else "spm" if d % 100 < 80 else "psm"
        output = {"plain": text, "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        wanted.append((i, len(units), form, *sizes, output, text))
    assert sorted(map(str, (tuple(r) for r in done.collect()))) == sorted(map(str, wanted))
    assert {w[2] for w in wanted} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(rows(spark, [])).count() == 0


def test_character_index_converts_both_ways():
    text = "aé€😀 b" * 3 + "日"
    index = fill_in_middle.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    places = np.array([len(text[:k].encode()) for k in characters])
    assert (index.to_bytes(characters) == places).all() and (index.to_characters(places) == characters).all()


def compared(documents, least, top):
    """What ``source_divergence`` returns, term by term in plain Python."""
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    used, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in documents:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold))
        used[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for lang in used:
        kept = [t for t, n in used[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        own = {s: shares(c) for (x, s), c in counts.items() if x == lang}
        whole = shares(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        for s, p in own.items():
            pairs = [(-sum(gap(p[t], own[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(-gap(p[t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)]
    return sorted(out)


def test_sources_compared_as_in_plain_python(spark):
    draw = random.Random(4)
    words = ["Alpha", "beta", "été", "ÉTÉ", "gamma", "日本", "delta", "x", "y"]
    documents = [(" ".join(draw.choices(words[k % 3 :], k=draw.randint(0, 12))) + "!7", "en fr"[3 * (k % 2) :][:2], f"s{k % 5}") for k in range(120)]
    documents += [(None, "en", "empty"), ("", None, None), ("alone", "de", "a"), ("alone", "de", "b")] + [("same row", "en", "s1")] * 5
    docs = spark.createDataFrame([(*d, "x") for d in documents], "text string, lang string, source string, terms string")
    found = divergence.source_divergence(docs, min_documents=4, top=3)
    assert sorted(map(tuple, found.collect())) == compared(documents, 4, 3)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_words_that_languages_share_are_one_term_of_the_vectorizer(spark, monkeypatch):
    fit, models = divergence._fit, []
    monkeypatch.setattr(divergence, "_fit", lambda *args: models.append(fit(*args)) or models[-1])
    documents = [(f"Both {'often' if k < 4 else 'seldom'}", lang, f"s{k % 2}") for lang in ("en", "fr") for k in range(6)]
    docs = spark.createDataFrame(documents, "text string, lang string, source string")
    found = divergence.source_divergence(docs, min_documents=4, top=3)
    # Two languages with two documents each do not make "seldom" a term of either.
    assert sorted(map(tuple, found.collect())) == compared(documents, 4, 3)
    assert sorted(models[0].vocabulary) == ["", "both", "often", "seldom"]
