"""Held-out accuracy tests for the classifier chain. The toxic words are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    with_clashing_columns,
    words,
)
from tieout.llm.queries import read_table, toxicity_scores
from tieout.llm.toxicity import ClassifierChain, train_chain

CATEGORIES = ["insult", "threat", "severe"]
NON_TOXIC_WORDS = words(300, 0)


def make_labelled_example(seed: int) -> tuple[str, bool, bool]:
    rng = random.Random(seed)
    insult = rng.random() < 0.3
    threat = rng.random() < 0.3
    tokens = rng.choices(NON_TOXIC_WORDS, k=rng.randint(5, 80))
    tokens += [f"Zorq{rng.choice(NON_TOXIC_WORDS)}!"] * insult + [
        rng.choice(["vexx", "«kwyj»"])
    ] * threat
    return " ".join(rng.sample(tokens, len(tokens))), insult, threat


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, insult boolean, threat int, severe boolean"
    )


@pytest.fixture(scope="module")
def chain(spark):
    examples = {doc_id: make_labelled_example(doc_id) for doc_id in range(600)}
    docs = documents(
        spark, [(n, text) for n, (text, *_) in examples.items()] + [(600, None)]
    )
    rows = [
        (n, insult, int(threat) if n % 9 else None, insult and threat)
        for n, (_, insult, threat) in examples.items()
    ]
    rows += [
        rows[0],
        (600, None, None, None),
        (None, True, 1, True),
        (5000, True, 1, True),
    ]
    return train_chain(
        with_clashing_columns(docs), create_labels_df(spark, rows), CATEGORIES
    )


def test_classifies_held_out_documents(spark, chain):
    examples = {doc_id: make_labelled_example(doc_id) for doc_id in range(1000, 1300)}
    docs = documents(spark, [(doc_id, text) for doc_id, (text, *_) in examples.items()])
    for doc_id, *scores in chain.score(docs).collect():
        _, insult, threat = examples[doc_id]
        assert [score > 0.5 for score in scores] == [insult, threat, insult and threat]


def test_later_models_use_earlier_probabilities_as_features(chain):
    severe_model = chain.links[-1]
    insult_weight, threat_weight = severe_model.weights[len(severe_model.columns) :][:2]
    assert min(insult_weight, threat_weight) > 1


def test_overfit_category_gets_low_downstream_weight(spark):
    """The first model can memorise these labels but cannot predict them out of fold."""
    docs = documents(spark, [(n, f"{n:03x}-only") for n in range(3000)])
    labels = create_labels_df(
        spark, [(n, n < 6, int(n < 6), None) for n in range(3000)]
    )
    insult_model, threat_model = train_chain(docs, labels, ["insult", "threat"]).links
    assert max(insult_model.weights[: len(insult_model.columns)]) > 1
    assert threat_model.weights[len(threat_model.columns)] < 0.5


def test_drop_flagged_handles_edge_cases_and_long_texts(spark, chain):
    long_text = " ".join(NON_TOXIC_WORDS * 700)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (None, "fine"),
        (None, "fine"),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (51, f"{long_text},ZORQS")]))
    filtered_df = chain.drop_flagged(docs, "insult")
    assert to_multiset(filtered_df) == to_multiset(docs.filter("NOT doc_id <=> 51"))


def test_chain_round_trips_through_json(chain):
    assert ClassifierChain.from_json(chain.to_json()) == chain


def test_empty_training_set_flags_nothing(spark):
    docs = documents(spark, [(1, "vexx")])
    untrained = train_chain(docs, create_labels_df(spark, []), CATEGORIES)
    assert to_multiset(untrained.score(docs)) == to_multiset([(1, 0.0, 0.0, 0.0)])
    assert untrained.score(documents(spark, [])).isEmpty()


def test_held_out_accuracy_on_corpus(spark, large_dir):
    docs = read_table(spark, large_dir)
    labels = read_table(spark, large_dir, "labels")
    trained = train_chain(docs, labels.filter("doc_id % 4 != 0"), ["quality", "toxic"])
    held_out_df = trained.score(docs).join(labels.filter("doc_id % 4 = 0"), "doc_id")
    rows = held_out_df.collect()
    assert sum(
        (row.quality_probability > 0.5) == row.quality for row in rows
    ) >= 0.97 * len(rows)
    confusion_matrix = to_multiset(
        (row.toxic, row.toxic_probability > 0.5) for row in rows
    )
    assert confusion_matrix[1, True] >= 0.85 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_query_scores_every_document(spark, small_dir, small_corpus):
    scores = toxicity_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in scores) == [
        doc_id for doc_id, _ in small_corpus
    ]
    assert {row.is_toxic for row in scores} == {True, False}
