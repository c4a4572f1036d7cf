import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, desc, lit, when

from ordertide.llm import queries
from ordertide.llm.language import identify_language, train_language_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_docs_df,
    store,
    with_conflicting_columns,
    words,
)
from tests.support import (
    to_multiset,
    collect_dicts,
    make_df,
    collect_by_key,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return train_language_model(
        queries.read_table(spark, medium_data, "documents").filter("doc_id % 2 = 0")
    )


def test_high_held_out_accuracy_and_low_rejection_rate(spark, medium_data):
    predictions = collect_by_key(
        queries.document_languages(spark, str(medium_data)), "doc_id"
    )
    held_out_rows = [
        row
        for row in read_table_rows(medium_data, "documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out_rows
    }
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in held_out_rows
            ]
        )
        > 0.97
    )
    assert np.mean([row["rejected"] for row in predictions.values()]) < 0.02
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_predictions_are_independent_of_held_out_labels_source_and_row_order(
    spark, small_data, tmp_path
):
    masked_lang = when(crc32(col("doc_id").cast("string")) % 4 == 2, "xx").otherwise(
        col("lang")
    )
    masked_df = queries.read_table(spark, small_data, "documents").withColumns(
        {"lang": masked_lang, "source": lit("s")}
    )
    data_dir = store(tmp_path, documents=masked_df.orderBy(desc("doc_id")))
    assert to_multiset(queries.document_languages(spark, data_dir)) == to_multiset(
        queries.document_languages(spark, str(small_data))
    )


def test_single_word_scores_are_calibrated(spark, medium_data, model):
    held_out_rows = [
        row for row in read_table_rows(medium_data, "documents") if row["doc_id"] % 2
    ]
    word_rows = [
        (word, row["lang"])
        for row in held_out_rows
        for word in words(row["text"])[20:24]
        if word.isalpha()
    ]
    rows = collect_dicts(
        identify_language(make_df(spark, word_rows, "text string, lang string"), model)
    )
    is_correct, scores = np.array(
        [(row["lang_pred"] == row["lang"], row["lang_score"]) for row in rows]
    ).T
    assert abs(is_correct.mean() - scores.mean()) < 0.1
    assert is_correct[scores > 0.9].mean() > is_correct[scores < 0.7].mean() + 0.2


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [None, "", "12 !? \u0301", "これは日本語の文章です", "Это русский текст"]
    rows = collect_dicts(
        identify_language(
            with_conflicting_columns(
                make_docs_df(spark, texts), "lang_pred", "lang_score"
            ),
            model,
        )
    )
    assert all(row["lang_rejected"] for row in rows)
    assert [(row["lang_pred"], row["lang_score"]) for row in rows[:3]] == [
        ("und", 0.0)
    ] * 3
    assert {row["lang_pred"] for row in rows[3:]} <= set(model.languages)


def test_long_text_is_not_truncated(spark, medium_data, model):
    french_text = " ".join(
        row["text"]
        for row in read_table_rows(medium_data, "documents")
        if row["lang"] == "fr"
    )
    rows = collect_dicts(
        identify_language(
            make_docs_df(spark, ["the and of " * 300_000 + french_text] * 2), model
        )
    )
    assert [(row["lang_pred"], row["lang_rejected"]) for row in rows] == [
        ("fr", False)
    ] * 2


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "abc", None), (2, None, "en")], ["und", "und"]),
        ([(1, "abc", "en")] * 2, ["en", "en"]),
    ],
)
def test_training_with_zero_or_one_valid_text(spark, rows, expected):
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA)
    assert [
        row["lang_pred"]
        for row in collect_dicts(
            identify_language(docs_df, train_language_model(docs_df))
        )
    ] == expected
