"""Corpus operators with production settings, exposed as `(spark, data_dir) -> DataFrame` functions.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality) and
`embeddings.parquet` (vec_id, embedding). Every query performs a full table scan.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ordertide.llm import (
    bpe,
    jaccard_join,
    language,
    line_dedup,
    mixing,
    pii,
    pivot_search,
    quality,
)
from ordertide.operators.messages import repartition_small_input

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across cores if the files are too small for Spark to split."""
    return repartition_small_input(read_table(spark, data_dir, "documents"), ["doc_id"])


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP address, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
        array_max("pii.score").alias("max_score"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    return bpe.round_trip_texts(
        read_documents(spark, data_dir), read_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, *, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and number of linked documents."""
    return jaccard_join.link_near_duplicates(
        read_documents(spark, data_dir), width=width, threshold=threshold
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Remove near duplicates of earlier lines and return each document's cleaned text and removed line count."""
    deduped_df = line_dedup.deduplicate_lines(
        read_documents(spark, data_dir), threshold=threshold
    )
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from labels."""
    docs = read_documents(spark, data_dir)
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_rule"
    )


def top_inner_products(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` other vectors by quantised inner product for each vector id divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize_vector(col("embedding"), 256).alias("vector")
    )
    index = pivot_search.build_pivot_index(vectors)
    return pivot_search.search_top_k(
        index, vectors.filter(col("vec_id") % query_every == 0), k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    is_holdout = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", is_holdout)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~is_holdout))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_score AS score",
        "lang_rejected AS rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights 5, 2, 1, 5, 2, 1, ..."""
    mix_plan = mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken")
