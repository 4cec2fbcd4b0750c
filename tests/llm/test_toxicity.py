"""Tests for the toxicity classifier, evaluated on held-out rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    documents,
    make_labelled_texts,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.rows import to_sorted_tuples, to_tuples
from tillsift.llm import ngrams
from tillsift.llm.corpus import read_corpus
from tillsift.llm.toxicity import is_held_out, toxicity_scores, train

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "no id", 1),
        (600, None, 0),
        (601, "no label", None),
        (602, "bad label", 7),
    ]
    train_df = table(
        spark, LABELLED_SCHEMA, [*make_labelled_texts(300) * 2, *edge_cases]
    )
    return train(
        add_conflicting_columns(train_df),
        add_conflicting_columns(train_df),
        n_features=512,
    )


def test_log_count_ratios_match_naive_bayes():
    ratios = ngrams.log_count_ratios(np.array([[0, 9], [3, 1]]), np.array([10.0, 2.0]))
    assert ratios.tolist() == pytest.approx([np.log(20), 0])


def test_ngrams_are_independent_of_chunk_size(monkeypatch):
    text = random_text("é", 50).encode()
    bucket_mask = np.ones(ngrams.BUCKETS, bool)
    counts = ngrams.count_ngrams(text, bucket_mask)
    buckets = ngrams.get_ngram_buckets(text)
    assert counts[1].sum() == sum(len(text) + 3 - n for n in range(3, 9))
    monkeypatch.setattr(ngrams, "CHARACTERS_AT_ONCE", 5)
    assert np.array_equal(ngrams.count_ngrams(text, bucket_mask), counts)
    assert set(ngrams.get_ngram_buckets(text)) == set(buckets)


def test_classifies_unseen_texts_correctly(spark, model):
    scored_df = model.score(
        table(spark, LABELLED_SCHEMA, make_labelled_texts(600)[300:])
    )
    assert scored_df.filter("predicted != toxic").count() == 0


def test_scores_edge_case_texts_without_truncation(spark, model):
    filler = f"{random_text(1, 30)} " * 5_000
    texts = [None, "", "é😀", filler, f"{filler} grumbloxa VILGROTO snarfelüs"]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, ""), (1, "")])
    )
    actual = to_sorted_tuples(model.score(docs_df), "doc_id", "predicted", "score")
    assert [row[1] for row in actual] == [0, 0, 0, 0, 0, 0, 1]
    assert len({row[2] for row in actual[:4]}) == 1 and all(
        0 <= row[2] <= 1 for row in actual
    )
    assert (
        to_sorted_tuples(model.without_toxic(docs_df)) == to_sorted_tuples(docs_df)[:-1]
    )
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "predicted"),
    [([], 0), ([(1, "only clean", 0)], 0), ([(1, "", 1), (2, "bad", 1)], 1)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, rows, predicted):
    train_df = table(spark, LABELLED_SCHEMA, rows)
    scored_df = train(train_df, train_df).score(documents(spark, [(1, "anything")]))
    assert to_tuples(scored_df, "predicted") == [(predicted,)]


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    labelled_df = table(spark, LABELLED_SCHEMA, make_labelled_texts(100))
    scores = []
    labelled_df.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    for held_out_label in (0, 1):
        toxic = (
            when(is_held_out(), held_out_label).otherwise(col("toxic")).alias("toxic")
        )
        labelled_df.select("doc_id", toxic).write.parquet(
            f"{tmp_path}/labels.parquet", mode="overwrite"
        )
        scores.append(to_sorted_tuples(toxicity_scores(spark, str(tmp_path))))
    assert scores[0] == scores[1]


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    labels_df = read_corpus(spark, sample_data(0.1), "labels")
    held_out_df = (
        toxicity_scores(spark, sample_data(0.1))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(to_tuples(held_out_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
