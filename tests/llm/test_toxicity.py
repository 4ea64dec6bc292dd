"""The toxicity model on held-out texts of the test data, and on odd rows."""

from __future__ import annotations

import os

import numpy as np

from cohortlens.llm import queries, toxicity
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    found = queries.toxicity_of_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("predicted", "toxic", "score").collect()
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    toxic, clean = ([r.score for r in rows if r.toxic == label] for label in (1, 0))
    in_order = np.searchsorted(np.sort(clean), toxic).sum() / (len(toxic) * len(clean))
    assert in_order > 0.95  # the chance that a toxic text scores above a clean one
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.93


def test_labels_of_held_out_documents_have_no_influence(spark):
    documents = documents_df(spark, [(i, f"text {i} " + "bad" * (i % 2)) for i in range(40)])
    labels = spark.range(40).selectExpr("id doc_id", "cast(id % 2 as int) toxic")
    flipped = labels.withColumn("toxic", queries.held_out().cast("int") * (1 - labels.toxic) + (~queries.held_out()).cast("int") * labels.toxic)
    models = [toxicity.train(documents, some.where(~queries.held_out())) for some in (labels, flipped)]
    assert (models[0].weights == models[1].weights).all() and models[0].intercept == models[1].intercept


def test_odd_rows_and_missing_labels(spark):
    documents = with_clashing_columns(documents_df(spark, ODD_ROWS))
    labels = spark.createDataFrame([(4, 1), (6, 0), (None, 1), (8, None), (99, 1)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    scored = toxicity.score_documents(documents, model).collect()
    assert len(scored) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.without_toxic(documents, model).columns == documents.columns
    nothing = toxicity.train(documents, labels.where("false"))
    assert toxicity.without_toxic(documents, nothing).count() == len(ODD_ROWS)
    assert toxicity.score_documents(documents.where("false"), nothing).count() == 0


def test_ngrams_stay_within_words():
    one, two = toxicity.character_ngrams("ab cd"), toxicity.character_ngrams("AB")
    assert set(two) <= set(one) and len(toxicity.character_ngrams("")) == 0
    assert len(np.intersect1d(toxicity.character_ngrams("b c"), one)) == 0
