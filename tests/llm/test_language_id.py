import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starhouse.llm import jobs, language_id
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, prose


@pytest.fixture(scope="module")
def predictions(spark, small_feeds):
    return sorted(jobs.predicted_languages(spark, small_feeds).collect())


def test_predicts_language_of_held_out_documents(predictions, sample_documents):
    labels = {doc_id: lang for doc_id, _, lang, _ in sample_documents}
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, predictions, sample_documents, tmp_path
):
    held_out_ids = {row.doc_id for row in predictions if row.held_out}
    rows = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang, None)
        for doc_id, text, lang, _ in sample_documents
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), pa.schema(DOCUMENT_SCHEMA)),
        tmp_path / "documents.parquet",
    )
    assert (
        sorted(jobs.predicted_languages(spark, str(tmp_path)).collect()) == predictions
    )


def test_classifies_more_than_eight_languages_using_full_text(table):
    rng = random.Random(2)

    def make_text(language: int, num_words: int) -> str:
        return prose(rng, num_words).translate(
            {code: 0x4E00 + 40 * language + code for code in range(97, 123)}
        )

    filters = language_id.train_filters(
        table((n, make_text(n % 11, 300), f"l{n % 11}") for n in range(330)), 20
    )
    texts = [make_text(language, 30) for language in range(11)] + [
        make_text(0, 8000) + make_text(9, 16_000)
    ]
    predicted = [
        filters.languages[index]
        for index in filters.shares(pa.array(texts)).argmax(axis=1)
    ]
    assert predicted == [f"l{language}" for language in (*range(11), 9)]


def test_scores_are_corrected_for_bloom_filter_false_positives():
    slots = (
        np.random.default_rng(0).random((1, 1 << language_id.SLOT_BITS)) < 0.8
    ).astype(np.uint8)
    saturated_filter = language_id.LanguageFilters(
        ("noise",), slots, np.array([0.8**language_id.PROBES])
    )
    text = "".join(map(chr, random.Random(3).choices(range(0x4E00, 0x9000), k=20_000)))
    assert abs(saturated_filter.shares(pa.array([text]))[0, 0]) < 0.03


def test_texts_without_letters_are_undetermined(odd_documents):
    rows = language_id.identify_languages(
        odd_documents, language_id.train_filters(odd_documents)
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 and row.row == "extra" for row in rows
    )
    assert [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]

    untrained = language_id.train_filters(odd_documents.filter("lang IS NULL"))
    assert {
        row.lang_pred
        for row in language_id.identify_languages(odd_documents, untrained).collect()
    } == {"und"}
