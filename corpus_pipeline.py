"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function `(spark, docs, sf_dir) -> DataFrame`. Its output is checkpointed as Parquet under
`spark.checkpoint.dir` and read back as the next stage's `docs`, so executor loss never recomputes an earlier stage.

Every stage processes untruncated text, drops extra input columns, and returns empty output for empty input.
Null text is treated as empty, null is a valid source, and rows with a null id are never considered duplicates.
Ties are broken by lowest id. Duplicate rows are kept or dropped together until the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from ordertide.llm.bpe import round_trip_texts
from ordertide.llm.jaccard_join import drop_near_duplicates
from ordertide.llm.language import identify_language, train_language_model
from ordertide.llm.line_dedup import deduplicate_lines
from ordertide.llm.mixing import plan_mix, apply_mix_plan
from ordertide.llm.queries import SOURCE_WEIGHTS, read_documents, read_vocabulary
from ordertide.llm.tasks import sanitize_text
from ordertide.llm.words import has_word
from ordertide.session import scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop the documents it rejects, including null and empty texts."""
    identified = identify_language(docs, train_language_model(docs))
    return identified.filter(~col("lang_rejected")).select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result."""
    cleaned = deduplicate_lines(docs).filter(
        (col("n_removed") == 0) | has_word(col("text"))
    )
    return _recompute_n_chars(cleaned)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. An upsampled document has one row per epoch, all with the same id."""
    return _recompute_n_chars(apply_mix_plan(plan_mix(docs, SOURCE_WEIGHTS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and check that the token ids decode back to its text. Null text yields no tokens."""
    return round_trip_texts(docs, read_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir`. Scratch tables are deleted after each stage is written."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name).locate()
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )
