"""Language identification using a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Its probabilities and
rejection thresholds are calibrated on held-out documents.
"""

from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    pmod,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from ordertide.llm.frames import with_struct_fields
from ordertide.llm.tasks import list_array, map_texts, lengths_to_offsets
from ordertide.llm.words import code_points, distinct_terms, split_words
from ordertide.operators.skew import lookup_join
from ordertide.session import materialize

UNDETERMINED = "und"
NUM_BUCKETS = 2**17
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4

_CALIBRATION_SHARE = 5  # Hold out 1 in N documents for calibration
_MAX_EXCERPT_LENGTH = 12
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Example(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    subwords: int
    language: int
    is_excerpt: bool


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. NUM_BUCKETS and EMBEDDING_DIM fix its size at about 8 MB, regardless of training data."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray  # Mask of the buckets seen during training
    # Longer texts provide more evidence, so logits are scaled by sharpness * num_subwords ** length_power.
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.5
    min_seen_share: float = 0.25

    def probabilities(
        self, mean_embeddings: np.ndarray, num_subwords: np.ndarray
    ) -> np.ndarray:
        scale = self.sharpness * np.maximum(num_subwords, 1) ** self.length_power
        return _softmax(mean_embeddings @ self.weights * scale[:, None])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        terms = distinct_terms(texts)
        buckets, subwords_per_term = _hash_subwords(terms.vocabulary)
        terms_per_text = np.bincount(terms.owners, minlength=len(texts))

        def sum_by_text(term_values: np.ndarray) -> np.ndarray:
            return _segment_sums(
                term_values.astype(float)[terms.indexes], terms_per_text
            )

        num_subwords = np.maximum(sum_by_text(subwords_per_term), 1)
        sums = [
            sum_by_text(_segment_sums(component[buckets], subwords_per_term))
            for component in self.embeddings.T
        ]
        seen_ratio = (
            sum_by_text(
                _segment_sums(self.seen[buckets].astype(np.int64), subwords_per_term)
            )
            / num_subwords
        )
        probs = self.probabilities(
            np.column_stack(sums) / num_subwords[:, None], num_subwords
        )

        top_language = np.array(self.languages, object)[probs.argmax(axis=1)]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        language = np.where(has_letter, top_language, UNDETERMINED)
        score = np.where(language == UNDETERMINED, 0.0, probs.max(axis=1))
        rejected = (score < self.min_score) | (seen_ratio < self.min_seen_share)
        columns = [pa.array(language, pa.string()), pa.array(score), pa.array(rejected)]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "lang_score", "lang_rejected"]
        )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    per_language: int = 1_000,
    max_documents: int = 20_000,
    epochs: int = 5,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on up to `per_language` distinct texts per language, capped at `max_documents` in total.

    Each text is used both in full and as a short excerpt. The model is calibrated to accept as many texts as possible
    while meeting the target `precision`. Rows with a null label or no letters are ignored; if no rows remain, the
    model always predicts `und`.
    """
    sample = _sample_per_language(
        docs.select(col(label).alias("lang"), col(text).alias("text")),
        per_language,
        max_documents,
    )
    words = split_words(col("text"))
    excerpt = F.slice(
        words,
        pmod("key", size(words)) + 1,
        pmod(xxhash64("key"), _MAX_EXCERPT_LENGTH) + 1,
    )
    texts = sample.select(
        "lang", "rank", posexplode(array("text", array_join(excerpt, " ")))
    )
    features = map_texts(
        docs.sparkSession,
        "col",
        _count_subword_buckets,
        "struct<buckets: array<int>, counts: array<int>>",
    )
    table = (
        texts.select("rank", "lang", "pos", features.alias("bag")).toArrow().flatten()
    )
    rows = sorted(
        zip(*(column.to_numpy() for column in table.columns)), key=lambda row: row[:3]
    )

    languages = sorted(table["lang"].unique().to_pylist()) or [UNDETERMINED]
    training_set, calibration_set = [], []
    for rank, lang, position, buckets, counts in rows:
        if total := int(counts.sum()):
            example = _Example(
                buckets,
                (counts / total).astype(np.float32),
                total,
                languages.index(lang),
                position > 0,
            )
            (training_set if rank % _CALIBRATION_SHARE else calibration_set).append(
                example
            )
    return _calibrate(
        _fit_sgd(training_set, languages, epochs, seed), calibration_set, precision
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `lang_score`, and a `lang_rejected` flag.

    The full text is scored, with words deduplicated so that repetition has no effect. A text is rejected if confidence
    is low or too few of its subwords were seen in training, e.g. for an unknown script. `lang_pred` still holds the top
    prediction, with ties broken alphabetically. Null texts and texts without letters are rejected with `und` and 0.

    Duplicate rows get identical results, empty input produces empty output, and existing columns with the same names
    are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = (
        "struct<lang_pred: string, lang_score: double, lang_rejected: boolean>"
    )
    return with_struct_fields(
        docs,
        map_texts(
            docs.sparkSession,
            text,
            lambda texts: broadcast_model.value.predict(texts),
            result_type,
        ),
    )


def _sample_per_language(
    docs: DataFrame, per_language: int, max_documents: int
) -> DataFrame:
    """Sample distinct texts and `rank` them within each `lang`. Sampling by hash avoids shuffling unselected texts."""
    valid_docs = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).withColumn("key", xxhash64("text"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("key"))
    keys = materialize(valid_docs.select("lang", "key").distinct())
    # Hashes are uniformly distributed, so a language's count gives a cutoff for its lowest hashes. Rank only those.
    cutoff = 2.0**64 * (2 * per_language + 50) / col("count") - 2.0**63
    candidates = (
        lookup_join(keys, keys.groupBy("lang").count(), ["lang"])
        .filter(col("key") <= cutoff)
        .drop("count")
    )
    ranked = candidates.withColumn("rank", rank).filter(col("rank") <= per_language)
    sampled_keys = ranked.orderBy("rank", "key", "lang").limit(max_documents)
    return valid_docs.join(broadcast(sampled_keys), ["lang", "key"]).dropDuplicates(
        ["lang", "key"]
    )


def _hash_subwords(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each `<term>`, returning the flattened buckets and the n-gram count per term."""
    codes, lengths = code_points(
        pc.binary_join_element_wise("<", terms.cast(pa.string()), ">", "")
    )
    remaining = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
        len(codes)
    )
    is_valid = remaining[:, None] > np.arange(MAX_SUBWORD_LENGTH)
    is_valid[:, 0] = (codes != ord("<")) & (codes != ord(">"))
    buckets = np.empty(is_valid.shape, np.int32)
    hashes = np.zeros(len(codes), np.uint64)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes + np.roll(codes, -offset)) * _HASH_FACTOR
        buckets[:, offset] = (hashes >> np.uint64(40)) % NUM_BUCKETS
    return buckets[is_valid], _segment_sums(is_valid.sum(axis=1), lengths)


def _count_subword_buckets(texts: pa.Array) -> pa.StructArray:
    """Return each text's hash buckets and the subword count per bucket."""
    terms = distinct_terms(texts)
    term_buckets = list_array(*_hash_subwords(terms.vocabulary)).take(terms.indexes)
    text_indexes = np.repeat(terms.owners, term_buckets.value_lengths().to_numpy())
    pairs, counts = np.unique(
        text_indexes * NUM_BUCKETS + term_buckets.flatten().to_numpy(),
        return_counts=True,
    )
    lengths = np.bincount(pairs // NUM_BUCKETS, minlength=len(texts))
    columns = [
        list_array(values.astype(np.int32), lengths)
        for values in (pairs % NUM_BUCKETS, counts)
    ]
    return pa.StructArray.from_arrays(columns, ["buckets", "counts"])


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    examples: list[_Example], languages: list[str], epochs: int, seed: int
) -> LanguageModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(EMBEDDING_DIM, len(languages))).astype(np.float32)
    seen = np.zeros(NUM_BUCKETS, bool)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for index, learning_rate in zip(
        order, np.linspace(1.0, 0.0, len(order), endpoint=False).tolist()
    ):
        buckets, frequencies, _, language, _ = examples[index]
        bucket_embeddings = embeddings[buckets]
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(mean_embedding @ weights)
        error[language] -= 1
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, learning_rate * (weights @ error)
        )
        weights -= learning_rate * np.outer(mean_embedding, error)
        seen[buckets] = True
    return LanguageModel(languages, np.asfortranarray(embeddings), weights, seen)


def _calibrate(
    model: LanguageModel, examples: list[_Example], precision: float
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then set the score and subword coverage thresholds."""
    if not examples:
        return model
    mean_embeddings = np.array(
        [example.shares @ model.embeddings[example.buckets] for example in examples]
    )
    num_subwords = np.array([example.subwords for example in examples])
    labels = np.array([example.language for example in examples])
    # As in Platt scaling, label smoothing prevents unbounded confidence when the sample has no misclassifications.
    smoothing = 1 / (len(examples) + 2)

    def compute_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(mean_embeddings, num_subwords)[
            np.arange(len(labels)), labels
        ].clip(1e-9, 1 - 1e-9)
        return -(
            (1 - smoothing) * np.log(label_probs) + smoothing * np.log1p(-label_probs)
        ).sum()

    grid = product(np.geomspace(0.01, 10, 31), (0.0, 0.25, 0.5, 0.75))
    model = min(
        (
            replace(model, sharpness=sharpness, length_power=power)
            for sharpness, power in grid
        ),
        key=compute_loss,
    )

    is_full_text = np.array([not example.is_excerpt for example in examples])
    probs, labels = (
        model.probabilities(mean_embeddings, num_subwords)[is_full_text],
        labels[is_full_text],
    )
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    accuracy = np.cumsum(
        (probs.argmax(axis=1) == labels)[confidence_order]
    ) / np.arange(1, len(labels) + 1)
    rejected = confidence_order[
        np.flatnonzero(accuracy >= precision).max(initial=-1) + 1 :
    ]
    seen_ratios = [example.shares @ model.seen[example.buckets] for example in examples]
    return replace(
        model,
        # Cap the threshold at `precision`, since a calibrated score that high already meets the target.
        min_score=float(min(precision, probs[rejected].max(initial=model.min_score))),
        min_seen_share=float(np.quantile(seen_ratios, 0.01) / 2),
    )
