"""Tests for the toxicity classifier, including held-out accuracy. The insults are synthetic."""

import random

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import collect_rows
from tests.llm.corpus import documents_df, prose, words
from tillbook.llm import queries
from tillbook.llm.kneser_ney import ClassModels, NgramCounts
from tillbook.llm.ragged import RaggedArray
from tillbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["grobble", "grobbish", "Snarf!", "«zwöck»"]


def abuse(rng, count):
    tokens = words(rng, count) + rng.choices(INSULTS, k=2 + count // 40)
    return " ".join(rng.sample(tokens, len(tokens)))


def labels(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(900)]
    doc_rows = [
        (doc_id, (abuse if toxic else prose)(rng, rng.randrange(5, 200)))
        for doc_id, toxic in label_rows
    ]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (3, 0),
        (None, 1),
        (900, 0),
        (5000, 1),
    ]
    docs_df = documents_df(spark, [*doc_rows, *doc_rows[:9], (900, None)])
    return fit_toxicity(
        docs_df, labels(spark, label_rows + edge_case_labels), max_docs_per_class=400
    )


def test_class_model_probabilities_sum_to_one_for_every_context():
    tokens = np.arange(1, 6, dtype=np.uint64)
    counts = NgramCounts(
        tokens=tokens,
        token_counts=np.array([[9, 4], [0, 6], [5, 5], [1, 0], [3, 2]]),
        is_telling=np.array([False, True, False, False, True]),
        contexts=tokens[[0, 1, 1]],
        followers=tokens[[1, 1, 2]],
        pair_counts=np.array([[0, 2], [0, 3], [0, 3]]),
    )
    models = ClassModels(counts)
    for context in range(1, 7):
        # Use single-token documents so that every second row scores only the next token of a bigram.
        bigrams = np.array(
            [(context, next_token) for next_token in range(1, 7)], np.uint64
        ).ravel()
        probabilities = np.exp(
            models.log_likelihoods(RaggedArray(bigrams, np.arange(len(bigrams) + 1)))[
                1::2
            ]
        )
        np.testing.assert_allclose(probabilities.sum(axis=0), 1)
        assert probabilities.min() > 0


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(1)
    rows = [
        (doc_id, (prose, abuse)[doc_id % 2](rng, rng.randrange(5, 3000)))
        for doc_id in range(200)
    ]
    scored_df = score_toxicity(documents_df(spark, rows), model)
    assert collect_rows(scored_df, "doc_id", "predicted") == [
        (doc_id, doc_id % 2) for doc_id in range(200)
    ]


def test_handles_edge_case_rows_unseen_inflections_and_trailing_toxic_text(
    spark, model
):
    text_with_toxic_suffix = prose(random.Random(2), 700_000) + " grobble" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "never seen before"),
        *[(4, "you GROBBER")] * 2,
        (5, text_with_toxic_suffix),
        (None, "snarf"),
    ]
    docs_df = documents_df(spark, rows)
    actual = collect_rows(score_toxicity(docs_df, model))
    assert [row[::2] for row in actual] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (5, 1),
    ]
    assert actual[1][1] == actual[2][1] and all(
        0 <= score <= 1 for _, score, _ in actual
    )
    assert collect_rows(drop_toxic(docs_df, model)) == collect_rows(
        docs_df.where("doc_id <= 3")
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "table", [[], [(1, "fine")]], ids=["no documents", "one class"]
)
def test_predicts_non_toxic_without_toxic_training_examples(spark, table):
    model = fit_toxicity(documents_df(spark, table), labels(spark, [(1, 0)]))
    assert collect_rows(
        score_toxicity(documents_df(spark, [(2, "grobble")]), model), "predicted"
    ) == [(0,)]


def test_held_out_accuracy_on_the_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    toxic, predicted = np.array(
        collect_rows(scored_df.where("held_out"), "toxic", "predicted"), bool
    ).T
    assert predicted[toxic].mean() >= 0.95 and predicted[~toxic].mean() <= 0.005
