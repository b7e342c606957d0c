"""Test language identification with numerical gradient checks and predictions on held-out text."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickmere.llm.byte_network import ByteNetwork, NetworkShape
from clickmere.llm.language_id import (
    filter_by_language_score,
    fit_language_model,
    identify_languages,
)
from clickmere.llm.queries import document_languages
from clickmere.llm.tables import read_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    TEXTS_SCHEMA,
    make_clean_documents,
    make_document,
    make_multilingual_text,
    prose,
)
from tests.rows import make_frame, collect_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_frame(spark, DOCS_SCHEMA, make_clean_documents()), steps_per_language=40
    )


def predictions(frame, model, texts):
    predictions_df = identify_languages(
        frame(TEXTS_SCHEMA, list(enumerate(texts))).coalesce(1), model
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(NetworkShape(8, 3, (1, 3), 2), 3, rng)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    windows = rng.integers(256, size=(5, 10))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        delta = rng.normal(0, 1e-7, parameter.shape)
        delta *= network.mask if parameter is network.filters else 1
        loss_before = compute_loss()
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predicts_language_of_unseen_texts(frame, model):
    cases = [(lang, size) for lang in SYLLABLES for size in (3, 40, 2_000)]
    actual = predictions(
        frame, model, [prose(7, size, lang).upper() for lang, size in cases]
    )
    assert [lang for lang, _ in actual] == [lang for lang, _ in cases]
    assert all(0.8 < score <= 1 for _, score in actual)


def test_prediction_reflects_entire_long_text(frame, model):
    prefix = prose(1, 60_000, "north")
    suffix = prose(2, 150_000, "south")
    ((lang, score),) = predictions(frame, model, [f"{prefix} {suffix}"])
    assert lang == "south" and score == pytest.approx(
        len(suffix) / len(prefix + suffix), abs=0.03
    )


def test_text_without_letters_is_undetermined_and_does_not_affect_other_rows(
    frame, model
):
    non_alpha_texts = [None, "", " \n", "12 + 3 € 😀"]
    *undetermined, letter_pred, word_pred = predictions(
        frame, model, [*non_alpha_texts, "ж", "kaki"]
    )
    assert undetermined == [("und", 0.0)] * len(non_alpha_texts)
    assert letter_pred[0] in SYLLABLES and [word_pred] == predictions(
        frame, model, ["kaki"]
    )


def test_training_is_independent_of_partitioning_and_keeps_rare_languages(frame):
    rows = [make_document(i, prose(i, 9)) for i in range(400)] + [
        make_document(0, prose(0, 9))
    ] * 200
    rows += [
        make_document(1, prose(1, 90, "east"), "east"),
        make_document(2, "123", "digits"),
    ]
    rows += [make_document(3, None, "empty"), make_document(4, prose(4), None)]
    first, second = (
        fit_language_model(
            frame(DOCS_SCHEMA, rows).repartition(n),
            max_examples=50,
            steps_per_language=5,
        )
        for n in (1, 5)
    )
    assert first.languages == second.languages == ["east", "north"]
    assert np.array_equal(first.network.filters, second.network.filters)


def test_untrained_model_predicts_undetermined_and_drops_no_rows(frame):
    untrained_model = fit_language_model(frame(DOCS_SCHEMA, []))
    assert predictions(frame, untrained_model, [prose(1)]) == [("und", 0.0)]
    assert (
        filter_by_language_score(
            frame(TEXTS_SCHEMA, [(1, prose(1))]), untrained_model
        ).count()
        == 1
    )


def test_filter_drops_multilingual_texts_and_preserves_columns(frame, model):
    monolingual_row = (None, prose(1), None, None, None)
    docs = frame(
        DOCS_SCHEMA,
        [
            monolingual_row,
            monolingual_row,
            make_document(2, make_multilingual_text(999)),
            make_document(3, None),
        ],
    )
    docs = docs.withColumns({"score": lit("mine"), "row": lit(1)})
    assert (
        filter_by_language_score(docs, model).collect()
        == [(*monolingual_row, "mine", 1)] * 2
    )
    assert identify_languages(docs, model).dtypes[-1] == ("score", "double")
    assert filter_by_language_score(docs.limit(0), model).isEmpty()


def test_query_excludes_held_out_documents_from_training(spark, frame, tmp_path):
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(40)]
    langs = ["south" if is_held_out else "north" for is_held_out in held_out]
    rows = [make_document(i, prose(i, 20, lang), lang) for i, lang in enumerate(langs)]
    frame(DOCS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_tuples(
        document_languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert actual == [
        (i, is_held_out, "north") for i, is_held_out in enumerate(held_out)
    ]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    held_out_df = document_languages(spark, data_dir).filter("held_out")
    held_out_df = held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
