import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tillhouse.llm.attention import Bags, ForwardPass, TrainingConfig, fit
from tillhouse.llm.quality_model import PASSAGE_WORDS, QualityModel

SHORT_TRAINING_CONFIG = TrainingConfig(steps=400)


def generate_article(seed: int, num_passages: int, spam_index: int | None) -> str:
    """Generate an article, optionally replacing the passage at `spam_index` with synthetic spam."""
    passages = [
        generate_text(1000 * seed + index, PASSAGE_WORDS)
        for index in range(num_passages)
    ]
    if spam_index is not None:
        passages[spam_index] = " ".join(
            f"{word.upper()}$$" for word in words(seed, PASSAGE_WORDS)
        )
    return "\n".join(passages)


@pytest.fixture(scope="module")
def corpus(spark):
    articles = [
        (n, generate_article(n, 7, n % 7 if n % 2 else None)) for n in range(200)
    ]
    docs_df = documents(spark, [*articles, (None, "x"), (300, None)])
    labels = [
        *((n, 1 - n % 2) for n in range(150)),
        (0, 1),
        (151, None),
        (None, 0),
        (300, 0),
        (999, 1),
        (153, 7),
    ]
    return add_conflicting_columns(docs_df, "label", "quality"), spark.createDataFrame(
        labels, "doc_id long, quality int"
    )


@pytest.fixture(scope="module")
def model(corpus) -> QualityModel:
    return QualityModel.fit(*corpus, training=SHORT_TRAINING_CONFIG)


def test_gradients_match_finite_differences():
    bags = Bags(np.random.default_rng(0).normal(size=(9, 4)), np.array([0, 1, 4, 9]))
    labels = np.array([1, 0, 1])
    weights = fit(
        bags, labels, TrainingConfig(hidden_size=3, attention_size=2, steps=20)
    )

    def loss(name: str, perturbation: np.ndarray) -> float:
        scores = ForwardPass(
            weights | {name: weights[name] + perturbation}, bags
        ).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in ForwardPass(weights, bags).gradients(labels).items():
        perturbations = 1e-6 * np.eye(gradient.size).reshape(-1, *gradient.shape)
        assert gradient.ravel() == pytest.approx(
            [(loss(name, h) - loss(name, -h)) / 2e-6 for h in perturbations], abs=1e-8
        )


def test_max_instances_limits_training_steps_for_large_bags():
    bags = Bags(
        np.random.default_rng(0).normal(size=(1000, 4)), np.array([0, 400, 1000])
    )
    labels = np.array([1, 0])
    actual, expected = (
        fit(bags, labels, config)
        for config in (TrainingConfig(max_instances=5000), TrainingConfig(steps=5))
    )
    assert all(np.array_equal(actual[name], expected[name]) for name in expected)


def test_attention_identifies_spam_passage_in_held_out_documents(corpus, model):
    predictions = model.score(
        corpus[0].filter(col("doc_id").between(150, 199))
    ).collect()
    assert all((row.score > 0.5) == (row.doc_id % 2 == 0) for row in predictions)
    assert all(
        (row.n_passages, row.key_passage) == (7, row.doc_id % 7)
        for row in predictions
        if row.doc_id % 2
    )


def test_long_documents_are_scored_without_truncation(spark, model):
    predictions = collect_by_id(
        model.score(
            documents(
                spark,
                [
                    (0, generate_article(1, 2000, None)),
                    (1, generate_article(1, 2000, 1999)),
                ],
            )
        )
    )
    assert (
        predictions[1].key_passage == 1999
        and predictions[1].score < predictions[0].score
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same " * 128),
        (3, "same " * 128),
        (3, "same " * 128),
    ]
    predictions = model.score(
        add_conflicting_columns(documents(spark, rows), "score", "record")
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 and row.record == "mine" for row in predictions)
    assert (
        predictions[0].score == pytest.approx(predictions[1].score)
        and predictions[0].n_passages == 1
    )
    assert [row.key_attention for row in predictions[-3:]] == pytest.approx(
        [0.5] * 3, abs=0.05
    )
    assert model.score(documents(spark, [])).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    docs_df, labels_df = corpus
    doc_limit_model = QualityModel.fit(
        docs_df.filter("doc_id < 200"),
        labels_df,
        max_documents=20,
        training=SHORT_TRAINING_CONFIG,
    )
    duplicated_df = docs_df.union(docs_df).filter("doc_id < 200").repartition(4)
    passage_limit_model = QualityModel.fit(
        duplicated_df,
        labels_df,
        max_passages=20 * 7 + 3,
        training=SHORT_TRAINING_CONFIG,
    )
    assert all(
        np.array_equal(doc_limit_model.weights[name], passage_limit_model.weights[name])
        for name in doc_limit_model.weights
    )


def test_empty_training_set_yields_neutral_score(spark, corpus):
    model = QualityModel.fit(documents(spark, []), corpus[1])
    assert model.score(documents(spark, [(0, "Anything.")])).first().score == 0.5
