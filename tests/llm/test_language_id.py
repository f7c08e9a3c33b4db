import zlib
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    filter_identified_languages,
    predict_language,
)
from tests.llm.support import (
    create_df,
    sorted_rows,
    random_words,
    random_text,
    zipf_text,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


def collect_predictions(spark, model, texts):
    predictions_df = create_df(spark, list(enumerate(texts))).select(
        "doc_id", predict_language(spark, model, "text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages):
    codewords = build_codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        >= codewords.shape[1] / 2
    )
    assert (abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors():
    codewords = build_codewords(4)
    model = LanguageModel(list("abcd"), codewords, None, np.ones(codewords.shape))
    for language_idx, codeword in enumerate(codewords):
        margins = 3.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.posteriors(margins).argmax(axis=1) == language_idx).all()


def test_unreliable_bits_are_downweighted_per_language():
    codewords = build_codewords(3)
    reliability = np.ones((3, 3))
    margins = np.array([[-2.0, 2.0, 2.0]])
    assert (
        np.ptp(
            LanguageModel(list("abc"), codewords, None, reliability).posteriors(
                margins
            )[0, :2]
        )
        < 1e-9
    )
    reliability[1] = [1.4, 1.4, 0.2]
    assert (
        LanguageModel(list("abc"), codewords, None, reliability).posteriors(margins)[
            0, 1
        ]
        > 0.75
    )


def test_classifies_same_script_languages_with_capped_training_sample(spark, rng):
    vocabularies = {f"l{i}": random_words(rng, 150) for i in range(12)}
    rows = [
        (0, zipf_text(rng, words, 60), lang)
        for lang, words in vocabularies.items()
        for _ in range(60)
    ]
    model = fit_language_model(
        create_df(spark, rows + rows[:1] * 360, LABELLED_DOCS_SCHEMA),
        docs_per_language=30,
    )
    predictions = collect_predictions(
        spark, model, [zipf_text(rng, words, 40) for words in vocabularies.values()]
    )
    assert [(lang, ambiguous) for lang, _, ambiguous in predictions] == [
        (lang, False) for lang in vocabularies
    ]


def test_predicts_and_filters_edge_case_texts(spark, rng):
    rows = [
        (1, "aaa aa", "first"),
        (2, "bbb bb", "second"),
        (3, None, "first"),
        (None, "ccc", None),
    ]
    model = fit_language_model(create_df(spark, rows, LABELLED_DOCS_SCHEMA))
    long_mixed_text = "aaa " * 50_000 + "bbb " * 150_000
    texts = [None, "", "12 + 3", "aaa bbb", "жж", "AAA", long_mixed_text]
    *no_letter_preds, tied_pred, unseen_pred, confident_pred, long_text_pred = (
        collect_predictions(spark, model, texts)
    )
    assert no_letter_preds == [("und", 0.0, False)] * 3
    assert tied_pred == unseen_pred == ("first", 0.5, True)
    assert (confident_pred[0], confident_pred[2]) == (
        "first",
        False,
    ) and long_text_pred == ("second", 1.0, False)

    docs_df = create_df(spark, [*enumerate(texts[:-1]), (5, "AAA"), (None, "bb")])
    filtered_df = filter_identified_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id").collect()) == [(5,), (5,), (None,)]


def test_handles_empty_and_single_language_training_sets(spark, rng):
    assert collect_predictions(
        spark, fit_language_model(create_df(spark, [], LABELLED_DOCS_SCHEMA)), ["word"]
    ) == [("und", 0.0, False)]
    single_language_model = fit_language_model(
        create_df(spark, [(1, random_text(rng, 9), "only")], LABELLED_DOCS_SCHEMA)
    )
    assert collect_predictions(spark, single_language_model, ["word", "7"]) == [
        ("only", 1.0, False),
        ("und", 0.0, False),
    ]
    assert collect_predictions(spark, single_language_model, []) == []


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, rng):
    rows = [
        (
            doc_id,
            random_text(rng, 9),
            "hidden" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "seen",
        )
        for doc_id in range(30)
    ]
    create_df(spark, rows, LABELLED_DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_labels_with_only_null_texts_are_excluded_from_training(spark):
    rows = [("some words", "known"), (None, "absent"), ("other words", None)]
    assert fit_language_model(
        create_df(spark, rows, "text string, lang string")
    ).languages == ["known"]
