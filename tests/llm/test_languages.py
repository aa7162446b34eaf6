import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm.languages import Evidence, LanguageModel, estimate_proportions

# Synthetic languages. The first two share some syllables.
LANGUAGES = {
    "aa": ("ta", "ke", "mo", "ri", "su", "na", "pel"),
    "bb": ("ta", "ke", "sch", "ung", "orf", "ü", "zwi"),
    "cc": ("ко", "на", "ство", "ли", "жи"),
}
SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(lang: str, seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, LANGUAGES[lang])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (seed, generate_language_text(lang, seed, 200), lang)
        for lang in LANGUAGES
        for seed in range(10)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "dd"),
        (2, generate_language_text("aa", 0, 50), None),
        rows[0],
    ]
    return LanguageModel.fit(
        add_conflicting_columns(
            spark.createDataFrame(rows + edge_case_rows, SCHEMA), "cell", "count"
        )
    )


def test_estimated_proportions_maximise_the_likelihood():
    evidence = Evidence(
        np.array([[0.9, 0.1, 0.5], [0.1, 0.8, 0.4]]),
        np.array([6, 3, 2]),
        np.array([0, 3]),
    )
    best_proportion = max(
        np.linspace(0, 1, 1001),
        key=lambda p: evidence.log_likelihood(np.array([[p], [1 - p]]))[0],
    )
    assert estimate_proportions(evidence, np.ones((2, 1)))[:, 0] == pytest.approx(
        [best_proportion, 1 - best_proportion], abs=0.005
    )


def test_identifies_language_of_held_out_monolingual_documents(spark, model):
    rows = [
        (seed, generate_language_text(lang, seed, 12 + seed % 90), lang)
        for lang in LANGUAGES
        for seed in range(100, 130)
    ]
    predictions = model.identify(spark.createDataFrame(rows, SCHEMA)).collect()
    assert model.languages == tuple(LANGUAGES)
    assert all(
        (row.lang_pred, row.score, len(row.languages)) == (row.lang, 1.0, 1)
        for row in predictions
    )


def test_language_proportions_cover_full_text_and_ignore_isolated_words(spark, model):
    texts = [
        f"{generate_language_text('aa', 50, 30_000)} {generate_language_text('cc', 51, 70_000)}",
        f"{generate_language_text('bb', 52, 500)} {generate_language_text('aa', 53, 300)} {generate_language_text('cc', 54, 200)}",
        f"{generate_language_text('aa', 55, 300)} кона",
    ]
    predictions = collect_by_id(model.identify(documents(spark, enumerate(texts))))
    assert dict(predictions[0].languages) == pytest.approx(
        {"cc": 0.7, "aa": 0.3}, abs=0.01
    )
    assert dict(predictions[1].languages) == pytest.approx(
        {"bb": 0.5, "aa": 0.3, "cc": 0.2}, abs=0.05
    )
    assert [
        (predictions[n].lang_pred, len(predictions[n].languages)) for n in range(3)
    ] == [("cc", 2), ("bb", 3), ("aa", 1)]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *enumerate([None, "", " \n", "12 + 3 🙂 ́"]),
        (None, "ко"),
        (9, "ко"),
        (9, "ко"),
        (10, "語"),
    ]
    predictions = model.identify(
        add_conflicting_columns(documents(spark, rows), "score", "record")
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:-1]] == [
        ("und", 0.0)
    ] * 4 + [("cc", 1.0)] * 3
    assert predictions[-1].lang_pred in LANGUAGES and predictions[-1].record == "mine"


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs_df = spark.createDataFrame(
        [(0, "same words", "yy"), (1, "same words", "xx")], SCHEMA
    )
    assert {
        row.lang_pred for row in LanguageModel.fit(docs_df).identify(docs_df).collect()
    } == {"xx"}
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.fit(docs_df, max_languages=1)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    untrained_model = LanguageModel.fit(spark.createDataFrame([], SCHEMA))
    assert (
        untrained_model.identify(documents(spark, [(0, "words")])).first().lang_pred
        == "und"
    )
