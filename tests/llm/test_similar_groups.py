"""Large groups of similar documents, documents of many lines, and the pipeline; all texts are made up for the tests."""

import random
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendspark.llm import line_dedup, near_dedup


def words(draw, n):
    return [f"w{draw.randrange(10**7)}" for _ in range(n)]


def altered(draw, text, n):
    """A copy with ``n`` other words at its end, so that its set of single words changes by exactly these."""
    return text[: len(text) - n] + words(draw, n)


def exact_components(texts, similarity):
    label = list(range(len(texts)))
    sets = [set(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("node_size", [32, 128])
def test_templates_and_clouds_of_copies_match_all_pairs(spark, monkeypatch, node_size):
    """Small nodes make a few hundred documents branch as deep as very many would."""
    monkeypatch.setattr(near_dedup, "NODE_SIZE", node_size)
    draw = random.Random(5)
    template, base = words(draw, 70), words(draw, 100)
    forms = [template + words(draw, 30) for _ in range(250)]  # about 0.54 alike
    forms += [altered(draw, form, 8) for form in forms[:40]]  # 0.85 alike
    copies = [altered(draw, base, draw.randint(1, 4)) for _ in range(200)]  # over 0.9 alike
    texts = forms + copies
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows, width=1).collect()}
    wanted = exact_components(texts, 80)
    assert sum(found[i] != label for i, label in enumerate(wanted)) <= 1  # the join finds nearly every link


def test_copies_that_meet_in_many_trees_are_compared_once(spark):
    draw = random.Random(8)
    text = words(draw, 200)
    texts = [text, altered(draw, text, 2), words(draw, 200)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    nodes = near_dedup.small_nodes(near_dedup.shingle_signatures(rows, 1).localCheckpoint())
    assert nodes.count() == 2 and nodes.select("node").distinct().count() == 1


def test_signing_many_long_texts_takes_little_memory():
    draw = random.Random(9)
    texts = [" ".join(words(draw, 2000)) for _ in range(50)] * 40
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], ["id", "text"])
    tracemalloc.start()
    signed = sum(part.num_rows for part in near_dedup._signed([batch], 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert signed == 2000 and peak < 1.5 * batch.nbytes


def test_many_lines_of_one_document_go_at_once(spark):
    lines = [f"line number {i} of the {i * 7919 % 10007} list {i * i}" for i in range(6000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines[::2], "", "left alone here"]))],
                                 "doc_id long, text string").withColumn("row", F.lit("a")).withColumn("gone", F.lit("b"))
    found = {r.doc_id: r for r in line_dedup.deduplicated(docs, similarity=1.0).collect()}
    assert found[1].removed_lines == 0 and found[2].removed_lines == 3000
    assert found[2].text == "\nleft alone here" and (found[2].row, found[2].gone) == ("a", "b")


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with repeated and NULL ids, and with columns named like the stages' own."""
    draw = random.Random(6)
    text = {k: " ".join(words(draw, 40)) for k in "abcdefgh"}
    near = " ".join(text["a"].split(" ")[:38] + ["x", "y"])
    rows = [(1, text["a"]), (1, text["a"]), (None, text["a"]), (2, near), (2, text["b"]), (3, text["c"]), (4, None), (5, ""),
            (6, f"{text['d']}\n{text['c']}"), (None, text["e"]), (None, text["e"]), (None, text["f"])]
    names = ("copy", "size", "target", "source_size", "copies", "removed_lines", "doc", "key")
    docs = spark.createDataFrame([(i, t, "en", "s" if t else None, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names]), text, near


def kept(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark, documents):
    docs, text, _ = documents
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns and {r["key"] for r in found.collect()} == {"own key"}
    assert kept(found) == sorted([(None, text["a"]), (2, text["b"]), (3, text["c"]), (4, None), (5, ""), (6, f"{text['d']}\n{text['c']}"),
                                  (None, text["e"]), (None, text["f"])], key=str)


def test_repeated_lines_go_and_columns_stay(spark, documents):
    docs, text, near = documents
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert found.columns == docs.columns and {r["doc"] for r in found.collect()} == {"own doc"}
    assert {r.removed_lines for r in found.collect()} == {"own removed_lines"}
    rows = kept(found)
    assert (6, text["d"]) in rows and (4, None) in rows and (5, "") in rows and (2, near) not in rows and (1, text["a"]) not in rows
    assert all(r.n_chars == len(r.text or "") for r in found.collect())  # also that of a NULL text


def test_mix_repeats_rows_and_keeps_their_columns(spark, documents):
    docs, _, _ = documents
    found = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {(r["size"], r.target, r.source_size, r.copies) for r in found} == {("own size", "own target", "own source_size", "own copies")}
    assert {r.copy for r in found} <= {1, 2} and len(found) >= 10


def test_pipeline_drops_what_each_stage_finds(spark, documents, tmp_path):
    """Labelled rude texts, a benchmark passage and copies go; clean documents stay, also from a table without rows."""
    docs, text, _ = documents
    draw = random.Random(7)
    item = " ".join(words(draw, 30))
    more = [(100 + i, " ".join(words(draw, 20) + (["you", "horrid", "vermin"] * 3 if i % 2 else ["thank", "you"])), "en", "t", 0) for i in range(80)]
    more.append((500, f"{text['g']} {item} {text['h']}", "en", "t", 0))
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").union(spark.createDataFrame(more, "doc_id long, text string, lang string, source string, n_chars long"))
    labels = spark.createDataFrame([(100 + i, 1, i % 2) for i in range(80)], "doc_id long, quality int, toxic int")
    for name, table in (("labels", labels), ("benchmark", spark.createDataFrame([(1, item)], "item_id long, text string"))):
        for folder in ("full", "empty"):
            table.write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    rows.write.parquet(f"{tmp_path}/full/documents.parquet")
    rows.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/full").collect()}
    assert 500 not in found and not found & {100 + i for i in range(1, 80, 2)}
    assert len(found & {100 + i for i in range(0, 80, 2)}) >= 35
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_lines_are_compared_by_spark_alone(spark, monkeypatch):
    plans = []

    def noted(df, label):
        plans.append(df._jdf.queryExecution().toString())
        return write(df, label)

    write = line_dedup.written
    monkeypatch.setattr(line_dedup, "written", noted)
    lines = ["the first line of all that is long enough to have a copy with another end", "something else altered here"]
    docs = spark.createDataFrame([(1, lines[0]), (2, f"{lines[0]}s\n{lines[1]}")], "doc_id long, text string").localCheckpoint()
    found = {r.doc_id: r.text for r in line_dedup.deduplicated(docs).collect()}
    assert found == {1: lines[0], 2: lines[1]}
    assert plans and not any("InArrow" in plan or "Python" in plan for plan in plans)
