"""Classifiers on documents that they didn't learn from, and the limits of what they learn."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lendspark.llm import jobs, language, toxicity
from lendspark.llm.tables import read

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def known(spark):
    """Documents to learn from, and others, with language and label."""
    docs = read(spark, FOLDER, "documents").join(read(spark, FOLDER, "labels"), "doc_id", "left")
    return docs.where(~jobs.held_out(F.col("doc_id"))), docs.where(jobs.held_out(F.col("doc_id")))


def test_words_keep_their_vowel_signs():
    assert toxicity.words("हिन्दी में Ünder_score x² 12") == ["हिन्दी", "में", "ünder", "score", "x"]


def test_languages_with_twice_the_vocabulary(known):
    learn, asked = known
    result = []
    for times in (1, 2):
        model = language.fit_language(learn, times * 100_000, times * 30_000)
        result.append({r.doc_id: r.lang_pred for r in language.with_language(asked, model).collect()})
    truth = {r.doc_id: r.lang for r in asked.where("lang is not null and text rlike '[A-Za-z]{3}'").collect()}
    assert result[0] == result[1]
    assert sum(result[0][i] == lang for i, lang in truth.items()) >= 0.98 * len(truth)


def test_toxicity_with_twice_the_features(known):
    learn, asked = known
    result = []
    for features in (4096, 8192):
        model = toxicity.fit_toxicity(learn.select("text", "toxic"), features=features)
        result.append({r.doc_id: r.predicted for r in toxicity.with_toxicity(asked, model).collect()})
    assert result[0] == result[1]
    clean = [r.doc_id for r in asked.where("toxic = 0").collect()]
    assert sum(result[0][i] for i in clean) <= 0.02 * len(clean)


def test_quality_is_learned_from_few_labels_in_a_large_corpus(spark, tmp_dir, monkeypatch):
    """Pages made up here, of which one in thirty has a label."""
    monkeypatch.setattr(jobs, "TRAINING_ROWS", 150)
    draw = random.Random(1)

    def page(i):
        words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(60)]
        return (i, " ".join(words) if i % 3 else "## ".join([" ".join(words[:3]).upper()] * 15), f"s{i % 4}", "x")

    pages = [page(i) for i in range(3000)]
    spark.createDataFrame(pages, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 3000, 31)], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    result = jobs.document_quality(spark, tmp_dir).collect()
    assert len(result) == 3000 and sum((r.score > 0.5) == (r.doc_id % 3 > 0) for r in result) >= 0.95 * 3000
