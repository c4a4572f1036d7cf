import pyarrow as pa
import pytest

import corpus_pipeline
from ordertide.llm import queries
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    store,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, collect_dicts, make_df, read_table_rows


def test_each_stage_processes_previous_stage_output(spark, small_data, tmp_path):
    rows = read_table_rows(small_data, "documents")
    english_words = sorted(
        {
            word
            for row in rows
            if row["lang"] == "en"
            for word in words(row["text"])
            if word.isalpha()
        }
    )
    base_words = english_words[:400]
    extra_words = english_words[400:450]
    injected_docs = {
        1_000: " ".join(base_words),
        1_001: "\n".join(
            " ".join(base_words[start : start + 20]) for start in range(0, 400, 20)
        ),
        1_002: " ".join(base_words),
        1_003: f"{' '.join(extra_words)}\n{' '.join(base_words[:-1])}",
        1_004: "これは日本語の文章です",
        1_005: None,
    }
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()]
    data_dir = store(
        tmp_path,
        documents=with_conflicting_columns(
            make_df(spark, rows, DOCUMENT_SCHEMA), "size", "lang_rejected"
        ),
    )

    docs_df, stage_outputs = queries.read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == make_df(spark, [], DOCUMENT_SCHEMA).dtypes
        stage_outputs.append(
            [(row["doc_id"], row["text"]) for row in collect_dicts(docs_df)]
        )
    language_filtered, line_deduped, doc_deduped, mixed = stage_outputs

    assert dict(language_filtered).keys() & injected_docs == {
        1_000,
        1_001,
        1_002,
        1_003,
    }
    assert len(language_filtered) > 0.97 * len(rows)
    assert dict(line_deduped).keys() & injected_docs == {1_000, 1_001, 1_003}
    assert dict(line_deduped)[1_003] == " ".join(extra_words)
    assert dict(doc_deduped).keys() & injected_docs == {1_000, 1_003}
    assert all(dict(doc_deduped)[doc_id].startswith(text) for doc_id, text in mixed)
    assert len(dict(mixed)) < min(len(mixed), len(doc_deduped))
    word_count_before, word_count_after = (
        sum(len(words(text)) for _, text in output) for output in (doc_deduped, mixed)
    )
    assert word_count_after == pytest.approx(word_count_before, abs=11)
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    tokens = corpus_pipeline.run(spark, data_dir).toArrow()
    decoded = (
        queries.read_vocabulary()
        .decode(tokens["token_ids"].combine_chunks())
        .cast(pa.string())
    )
    assert to_multiset(
        zip(tokens["doc_id"].to_pylist(), decoded.to_pylist())
    ) == to_multiset(mixed)
    assert all(tokens["round_trips"].to_pylist())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    rows = [
        (doc_id, text, "en", None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "some words " * 50_000])
    ]
    docs_df = make_df(spark, [*rows, *rows, (None,) * 5], DOCUMENT_SCHEMA)
    results = collect_dicts(
        stage(
            spark,
            with_conflicting_columns(
                docs_df, "n_removed", "taken", "token_ids", "component_id", "rank"
            ),
            "",
        )
    )
    assert len(EDGE_CASE_TEXTS) in {row["doc_id"] for row in results}


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, store(tmp_path, documents=make_df(spark, [], DOCUMENT_SCHEMA))
        ).count()
        == 0
    )
