import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm.toxicity import (
    SubwordConfig,
    TrainingConfig,
    drop_flagged,
    score_documents,
    train_classifier,
)
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

# Synthetic insults, and misspellings of them that never appear in the training data.
INSULTS = ["grobnitch", "blarghead", "snivwick"]
MISSPELT = ["grobnitchh", "blargh3ad", "Snivwicks!"]


def text_with_word(word, seed):
    return f"{random_text(10 + seed % 30, seed)} {word} {random_text(10, -seed)}"


def make_labels_df(spark, pairs):
    return with_clashing_columns(spark.createDataFrame(pairs, "doc_id long, label int"))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [
        (i, text_with_word(rng.choice(INSULTS) if i % 5 == 0 else "", i))
        for i in range(600)
    ] + edge_case_rows()
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (901, None),
        (903, 0),
        (903, 0),
        (904, 0),
        (905, 0),
        (-5, 7),
        (5000, 1),
    ]
    return rows, make_labels_df(
        spark, [(i, int(i % 5 == 0)) for i in range(600)] + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_classifier(
        documents(spark, examples[0]), examples[1], TrainingConfig(max_examples=400)
    )


def test_classifies_unseen_texts_and_misspellings(model):
    for words, expected in ((INSULTS, 1), (MISSPELT, 1), ([""], 0)):
        texts = pa.array(
            [text_with_word(word, 1000 + seed) for word in words for seed in range(50)]
        )
        assert ((model.probabilities(texts) >= 0.3) == expected).mean() >= 0.9


@pytest.mark.parametrize("copies", [1, 300])
def test_score_is_softmax_of_mean_embedding_logits(model, copies):
    text = pa.array([f"{random_text(150, 1)} snivwick " * copies])
    embedding_table = np.zeros(
        (1 << model.subwords.bucket_bits, model.embeddings.shape[1])
    )
    embedding_table[model.known] = model.embeddings
    _, buckets, bucket_weights = next(model.subwords.bags(text))
    exp_logits = np.exp(
        bucket_weights @ embedding_table[buckets] @ model.weights + model.biases
    )
    assert model.probabilities(text)[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_character_ngrams_do_not_cross_word_boundaries():
    # Counts per text: words, then 3-, 4- and 5-grams of "<añb>" and "<c>".
    assert [
        np.diff(offsets).tolist()
        for _, offsets in SubwordConfig().buckets(["Añb \n c", ""])
    ] == [[2, 0], [4, 0], [2, 0], [1, 0]]


def test_training_is_independent_of_partitioning(spark, examples, model):
    retrained = train_classifier(
        documents(spark, examples[0][::-1], 5),
        examples[1],
        TrainingConfig(max_examples=400),
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    rows = [*edge_case_rows(), (1, random_text(30_000, 1) + " grobnitch" * 1500)]
    docs = documents(spark, rows)
    scores = score_documents(docs, model).collect()
    assert Counter((row.doc_id, row.score >= 0.3) for row in scores) == Counter(
        (i, i == 1) for i, _ in rows
    )
    filtered_df = drop_flagged(docs, model, 0.3)
    assert filtered_df.columns == docs.columns and row_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(rows[:-1])


@pytest.mark.parametrize("pairs", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, pairs):
    docs = documents(spark, [(1, "some text")])
    model = train_classifier(docs, make_labels_df(spark, pairs))
    assert score_documents(docs, model).first().score < 1e-5
    assert score_documents(documents(spark, []), model).isEmpty()
