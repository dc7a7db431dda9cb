import zlib

import numpy as np
import pytest

from driftwell.llm import queries
from driftwell.llm.language_id import (
    codewords,
    decode,
    identify_language,
    train_language_model,
)
from tests.helpers import assert_rows, records, table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, each sharing half of its alphabet with the next.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzäöüéèñ"[3 * i : 3 * i + 6] for i in range(9)
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(30, i, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(40)
    ]
    return create_df(
        spark,
        [*rows, (None, None, "unwritten"), (1, "unlabelled", None)],
        LABELLED_SCHEMA,
        ["label", "id"],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, rows_per_language=20)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    predictions = records(queries.document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["ambiguous"] for row in predictions]) < 0.005


@pytest.mark.parametrize("n_languages", [4, 6, 9, 40])
def test_decode_corrects_bit_errors(n_languages):
    codebook = codewords(n_languages)
    min_distance = min(
        (a != b).sum() for i, a in enumerate(codebook) for b in codebook[:i]
    )
    assert min_distance >= 4
    margins = 4.0 * codebook
    margins[:, : (min_distance - 1) // 2] *= -1
    assert decode(margins, codebook, np.ones(codebook.shape))[0].argmax(
        axis=1
    ).tolist() == list(range(n_languages))


def test_decode_downweights_unreliable_bits_per_language():
    codebook = np.array([[1, 1], [-1, -1]])
    tied_margins = np.array([[3.0, -3.0]])
    assert decode(tied_margins, codebook, np.ones((2, 2)))[0][0] == pytest.approx(
        [0.5, 0.5]
    )
    assert (
        decode(tied_margins, codebook, np.array([[1.5, 0.5], [1.0, 1.0]]))[0][0, 0]
        > 0.8
    )


def test_classifies_nine_languages_using_full_text(spark, model):
    rows = [
        (i, generate_text(10, 100 + i, alphabet).upper(), lang)
        for i, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    rows.append(
        (
            9,
            generate_text(2_000, 1, ALPHABETS["l0"])
            + " "
            + generate_text(100_000, 2, ALPHABETS["l5"]),
            "l5",
        )
    )
    result = identify_language(create_df(spark, rows, LABELLED_SCHEMA), model)
    assert_rows(
        result.select("doc_id", "lang_pred", "ambiguous"),
        [(i, lang, False) for i, _, lang in rows],
    )


def test_unknown_script_is_flagged_as_ambiguous(spark, model):
    (row,) = records(
        identify_language(create_df(spark, [(1, "совсем другой язык")]), model)
    )
    assert row["ambiguous"] and row["lang_pred"] in ALPHABETS


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in records(
        identify_language(
            create_df(spark, list(enumerate(EDGE_CASE_TEXTS)), clashing=["score"]),
            model,
        )
    ):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ALPHABETS and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["ambiguous"]) == (
                "und",
                0,
                True,
            )


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(7), rows_per_language=20)
    assert retrained.languages == list(ALPHABETS) and np.array_equal(
        retrained.weights, model.weights
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0.0, True)), ([(1, "abc", "only")], ("only", 1.0, False))],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    trivial_model = train_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    assert_rows(
        identify_language(create_df(spark, [(1, "text")]), trivial_model).drop(
            "doc_id", "text"
        ),
        [expected],
    )
    assert identify_language(create_df(spark, []), trivial_model).count() == 0
