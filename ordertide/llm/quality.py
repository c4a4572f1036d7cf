"""Document quality filters as Spark expressions: text statistics, two fixed rules and a learned decision list."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordertide.functions.expressions import let
from ordertide.llm.decision_lists import DecisionList, learn_decision_list
from ordertide.llm.frames import sample_labelled_texts, with_struct_fields
from ordertide.llm.words import has_word, split_words

REPEAT_WINDOW = 5


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the following counts over the full text, all 0 for null or empty text. Words are split on ASCII whitespace.

    - `n_words`: words. `word_chars`: code points in words.
    - `n_symbols`: characters in `#*$%&|<>`. `n_capitals`: uppercase letters. `n_non_letters`: non-letters in words.
    - `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once, including its first occurrence.
    """
    text_or_empty = coalesce(col(text), lit(""))

    def compute_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text_or_empty, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text_or_empty, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text_or_empty, lit(r"[^\p{L}\p{M}\s]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text_or_empty, "\n"), has_word)
    stats = let(
        split_words(text_or_empty),
        lambda words: let(non_blank_lines, lambda lines: compute_stats(words, lines)),
    )
    return with_struct_fields(docs, stats)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    *,
    max_documents: int = 20_000,
    rejection_cost: float = 20.0,
) -> DecisionList:
    """Learn rules on text statistics that flag documents with `label` 0, from at most `max_documents` examples.

    Rejecting a good document costs as much as keeping `rejection_cost` bad ones. Documents with a null key, text or
    label are excluded from training. With no bad examples, no rules are learned and every document is kept.
    """
    sample = with_text_statistics(
        sample_labelled_texts(docs, labels, [label], max_documents, key, text)
    )
    features = _quality_features()
    rows = sorted(
        sample.select(xxhash64("text"), col("labels")[0], *features.values()).collect()
    )
    targets, *values = (
        np.array([row[1:] for row in rows], float).reshape(-1, len(features) + 1).T
    )
    return learn_decision_list(
        dict(zip(features, values)),
        targets == 1,
        default=True,
        error_cost=rejection_cost,
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    text: str = "text",
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the text statistics, `base_failed`, `kept` and `quality_rule` (the first matching learned rule, or null).

    A document fails the base rules if it has fewer than `min_words` words (null or empty text has none), or if more
    than `max_repeat_percent` percent of its words are repeated. Such documents are never kept. Rows are processed
    independently, without a shuffle.

    Duplicate rows get identical results, and empty input gives empty output. Existing columns with the same names as
    the output columns are overwritten.
    """
    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    decision = rules.decide(_quality_features())
    return with_text_statistics(docs, text).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & decision["verdict"],
            "quality_rule": decision["rule"],
        }
    )


def _quality_features() -> dict[str, Column]:
    """Return the feature expressions for the decision list, keyed by name.

    The distinct-word ratio is omitted: it decreases with length, so a rule on it would reject very long good texts.
    """

    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "non_letter_share": safe_divide("n_non_letters", "word_chars"),
        "repeated_word_share": safe_divide("n_repeat_words", "n_words"),
        "repeated_line_share": safe_divide("n_dup_lines", "n_lines"),
        "word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "words": col("n_words"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the `words` covered by a duplicate n-gram. Sorting makes duplicates adjacent in O(n log n) time."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, index - 1)["words"], get(ngrams, index + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return least(get(duplicate_starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(duplicate_starts, count_non_overlapping),
            lit(0),
            lambda acc, x: acc + x,
        )

    # Fast path: most texts have no duplicate n-grams, which is much cheaper to check with hashes.
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    all_distinct = size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW
    sorted_ngrams = sort_array(transform(starts, build_ngram))
    return when(all_distinct, 0).otherwise(
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )
