"""Tests for language identification: held-out accuracy, closely related languages and label leakage."""

import random
import zlib

import numpy as np
import pytest

from kitline.llm import queries
from kitline.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from kitline.llm.linear_svm import fit_svm
from tests.llm.corpus import (
    make_documents,
    make_df,
    generate_random_words,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

# Synthetic languages with real language codes. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "en et sk ly bar hu ved øj",
    "nb": "en et sk ly bar hu ved øy",
    "sv": "en et sk ly bar hu ved ög",
    "ru": "на по ст ов ре ый",
    "uk": "на по ст ов ре ії",
    "zz": "山 水 日 月 人",
}


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    return [
        (" ".join(generate_random_words(rng, 40, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, generate_labelled_texts(1, 150), "text string, lang string"),
        rows_per_side=60,
    )


def test_each_family_has_one_svm_per_language_pair(model):
    families = {
        family.name: (family.languages, len(family.pairwise)) for family in model
    }
    assert families == {
        "germanic": (["da", "nb", "sv"], 3),
        "slavic-cyrillic": (["ru", "uk"], 1),
        "zz": (["zz"], 0),
    }


def test_distinguishes_closely_related_languages(spark, model):
    predictions = identify_languages(
        make_df(spark, generate_labelled_texts(2, 30), "text string, lang string"),
        model,
    )
    assert predictions.where(
        "lang != lang_pred OR score NOT BETWEEN 0.5 AND 1"
    ).isEmpty()


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(3)
    mixed_text = " ".join(
        generate_random_words(rng, 20_000, SYLLABLES["sv"])
        + generate_random_words(rng, 100_000, SYLLABLES["uk"])
    )
    documents = make_documents(spark, [mixed_text.upper(), None, "", "12 + ½ 🔩"])
    predictions = collect_sorted_rows(
        identify_languages(documents, model), "doc_id", "lang_pred"
    )
    assert predictions == list(enumerate(["uk", "und", "und", "und"]))
    assert collect_sorted_rows(drop_unidentified(documents, model), "doc_id") == [(0,)]


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("en", ("en", 1.0))])
def test_model_trained_on_zero_or_one_language(spark, lang, expected):
    documents = make_documents(spark, ["some words", "42"], lang)
    trained_model = train_language_model(documents)
    assert collect_sorted_rows(
        identify_languages(documents, trained_model), "lang_pred", "score"
    ) == [expected, ("und", 0.0)]
    assert collect_sorted_rows(
        drop_unidentified(documents, trained_model), "doc_id"
    ) == [(0,)]


def test_predicts_held_out_documents_without_label_leakage(
    spark, medium_plant, tmp_path
):
    documents = read_rows(medium_plant, "documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    predictions = collect_sorted_rows(queries.document_languages(spark, medium_plant))
    held_out_predictions = {
        doc_id: lang for doc_id, is_held_out, lang, *_ in predictions if is_held_out
    }
    assert held_out_predictions.keys() == held_out.keys()
    assert len(held_out_predictions.items() & held_out.items()) >= 0.98 * len(held_out)

    columns = {
        name: [row[name] for row in reversed(documents)]
        for name in ("doc_id", "text", "lang")
    }
    columns["lang"] = [
        "xx" if doc_id in held_out else lang
        for doc_id, lang in zip(columns["doc_id"], columns["lang"])
    ]
    assert (
        collect_sorted_rows(
            queries.document_languages(spark, write_corpus(tmp_path, documents=columns))
        )
        == predictions
    )


def test_svm_minimises_squared_hinge_loss():
    rng = np.random.default_rng(4)
    labels = np.repeat([1, -1], 100)
    features = rng.normal(0, 0.3, (200, 5)) + 0.1 * labels[:, None]

    def compute_loss(weights):
        return (
            weights @ weights / 2
            + (np.maximum(1 - labels * (features @ weights), 0) ** 2).sum()
        )

    fitted_weights = fit_svm(
        [(np.arange(5), row) for row in features], labels, width=5, cost=1.0
    )
    assert all(
        compute_loss(fitted_weights) < compute_loss(fitted_weights + noise)
        for noise in rng.normal(0, 0.05, (50, 5))
    )
