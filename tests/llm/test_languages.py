import random

import numpy as np
import pytest

from earshot.llm import queries
from earshot.llm.languages import (
    MAX_LANGUAGES,
    LanguageModel,
    fit_sparse_mixture_weights,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    make_df,
)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        make_df(
            spark,
            [*make_edge_case_documents(), (200, "123", "digits"), (201, "zz", "und")],
        )
    )


def predict_languages(spark, model, texts):
    return sorted(model.identify(make_df(spark, enumerate(texts))).collect())


def test_recovers_language_shares_and_ignores_isolated_foreign_words(spark, model):
    rng = random.Random(5)
    mixtures = [
        {"bb": 200},
        {"aa": 140, "cc": 60},
        {"cc": 100, "bb": 60, "aa": 40},
        {"aa": 199, "bb": 1},
    ]
    texts = [
        " ".join(
            generate_text(rng, num_words, lang) for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    *predictions, near_monolingual = predict_languages(spark, model, texts)
    for row, mixture in zip(predictions, mixtures):
        assert row.languages == list(mixture) and row.lang_pred == row.languages[0]
        assert row.shares == pytest.approx(
            [num_words / 200 for num_words in mixture.values()], abs=0.03
        )
        assert row.score == pytest.approx(row.shares[0])
    assert (near_monolingual.languages, near_monolingual.shares) == (["aa"], [1.0])


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(6)
    (row,) = predict_languages(
        spark,
        model,
        [f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 40_000, 'cc')}"],
    )
    assert row.lang_pred == "cc" and row.n_words == 60_000


def test_unseen_script_gets_known_label_with_zero_score(spark, model):
    (row,) = predict_languages(
        spark, model, ["это просто несколько слов на другом языке"]
    )
    assert row.lang_pred in model.languages and row.score == 0 and row.languages == []


def test_handles_edge_case_documents(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    docs = make_edge_case_documents()
    predictions = model.identify(make_df(spark, docs)).collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(doc_id, 0) for doc_id in range(100, 104)}
    predicted_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert all(
        predicted_by_id[doc_id] == lang
        for doc_id, _, lang, _ in docs
        if lang and doc_id not in range(100, 104)
    )
    assert [row.lang_pred for row in predict_languages(spark, model, [None, ""])] == [
        "und",
        "und",
    ]


def test_predicts_undetermined_without_training_labels(spark, model):
    empty_model = LanguageModel.fit(make_df(spark, []))
    assert [
        (row.lang_pred, row.n_words)
        for row in predict_languages(spark, empty_model, ["ka lo"])
    ] == [("und", 2)]
    assert model.identify(make_df(spark, [])).count() == 0


def test_fit_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="at most"):
        LanguageModel.fit(
            make_df(spark, [(i, "a", str(i)) for i in range(MAX_LANGUAGES + 1)])
        )


def test_sparsity_penalty_controls_selected_languages():
    likelihoods = np.array([[1, 1e-3], [1e-3, 1]])
    counts = np.array([95.0, 5.0])
    assert fit_sparse_mixture_weights(likelihoods, counts, penalty=10) == pytest.approx(
        [0.95, 0.05], abs=0.002
    )
    assert list(fit_sparse_mixture_weights(likelihoods, counts, penalty=20)) == [1, 0]


def test_query_accuracy_on_held_out_documents(spark, medium_warehouse):
    labels = {row["doc_id"]: row["lang"] for row in read_stored_rows(medium_warehouse)}
    predictions = queries.document_languages(spark, medium_warehouse).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.96
    )
