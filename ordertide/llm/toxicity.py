"""Toxicity scoring with a classifier chain: one logistic model per category, using earlier predictions as features.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2011). Each classifier is trained on the
out-of-fold probabilities of earlier ones, so their weights reflect how well they generalise to unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, pmod, struct, xxhash64

from ordertide.llm.frames import sample_labelled_texts, with_struct_fields
from ordertide.llm.tasks import list_array, map_texts
from ordertide.llm.words import distinct_terms

# Cap the word features per classifier to bound model size.
MAX_WORDS_PER_CLASSIFIER = 5_000

_TRAINING_STEPS = 300
_PRIOR_TEXTS = 4
_MIN_ODDS_RATIO = 3.0
_L1_PENALTY = 0.5
_INPUT_L2_PENALTY = 0.02


class _Bags(NamedTuple):
    """Sparse bags of words: entry i means text `owners[i]` contains the word with hash `vocabulary[indexes[i]]`."""

    vocabulary: pa.Array
    owners: np.ndarray
    indexes: np.ndarray

    @classmethod
    def of(cls, hashes: pa.ListArray) -> "_Bags":
        encoded = hashes.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            pc.list_parent_indices(hashes).to_numpy(),
            encoded.indices.to_numpy(),
        )

    def occurrences(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the position in `words` for each entry found in `words`."""
        positions = (
            pc.index_in(self.vocabulary, words).fill_null(-1).to_numpy()[self.indexes]
        )
        return self.owners[positions >= 0], positions[positions >= 0]

    def texts_with_each_word(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.indexes[text_mask[self.owners]], minlength=len(self.vocabulary)
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic model over the presence of `words` and dense `inputs` (intercept, length, earlier probabilities)."""

    words: pa.Array
    word_weights: np.ndarray
    input_weights: np.ndarray

    def probabilities(self, bags: _Bags, inputs: np.ndarray) -> np.ndarray:
        text_idx, word_idx = bags.occurrences(self.words)
        return _sigmoid(
            np.bincount(text_idx, self.word_weights[word_idx], len(inputs))
            + inputs @ self.input_weights
        )


@dataclass(frozen=True)
class ToxicityChain:
    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        hashes = _word_hashes(texts)
        bags = _Bags.of(hashes)
        inputs = _base_features(hashes)
        for classifier in self.links.values():
            inputs = np.column_stack([inputs, classifier.probabilities(bags, inputs)])
        has_words = hashes.value_lengths().to_numpy() > 0
        return pa.StructArray.from_arrays(
            list(inputs.T[-len(self.links) :] * has_words), list(self.links)
        )


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    key: str = "doc_id",
    text: str = "text",
    *,
    max_documents: int = 20_000,
    folds: int = 4,
) -> ToxicityChain:
    """Fit one classifier per category, in order. `categories` names 0/1 columns of `labels`.

    Uses at most `max_documents` labelled documents, without truncation. Rows with a null key, text or label are
    ignored. Duplicate texts share a fold. A category with no positive examples gets a probability near 0.
    """
    sample = sample_labelled_texts(docs, labels, categories, max_documents, key, text)
    words = map_texts(docs.sparkSession, "text", _word_hashes, "array<long>")
    table = sample.select(
        xxhash64("text", "labels").alias("order"),
        pmod(xxhash64("text"), folds).alias("fold"),
        words.alias("words"),
        "labels",
    ).toArrow()
    table = table.sort_by("order")
    hashes = table["words"].combine_chunks()
    fold_ids = table["fold"].to_numpy()
    targets = (
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
        .T
        == 1
    )
    bags = _Bags.of(hashes)
    inputs = _base_features(hashes)

    classifiers = {}
    for category, truth in zip(categories, targets):
        classifiers[category] = _fit(bags, inputs, truth, np.ones(len(truth), bool))
        if category != categories[-1]:
            oof_probs = np.zeros(len(truth))
            for is_holdout in (fold_ids == fold for fold in range(folds)):
                oof_probs[is_holdout] = _fit(
                    bags, inputs, truth, ~is_holdout
                ).probabilities(bags, inputs)[is_holdout]
            inputs = np.column_stack([inputs, oof_probs])
    return ToxicityChain(classifiers)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add `toxicity`, a struct of per-category probabilities, and `is_toxic`, true if any reaches `threshold`.

    The default threshold treats a false negative as about twice as costly as a false positive. Texts are never
    truncated. A text that is null or has no letters scores 0 in every category.

    Duplicate rows get identical results, empty input gives empty output, and existing output columns are overwritten.
    """
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)
    fields = ", ".join(f"`{category}`: double" for category in chain.links)
    probs = map_texts(
        docs.sparkSession,
        text,
        lambda texts: chain_bc.value.predict(texts),
        f"struct<{fields}>",
    )
    scored_df = with_struct_fields(docs, struct(probs.alias("toxicity")))
    return scored_df.withColumn("is_toxic", array_max(array("toxicity.*")) >= threshold)


def _word_hashes(texts: pa.Array) -> pa.ListArray:
    terms = distinct_terms(texts)
    return list_array(
        terms.hashes().view(np.int64), np.bincount(terms.owners, minlength=len(texts))
    )


def _base_features(hashes: pa.ListArray) -> np.ndarray:
    """Return an intercept and the log of each text's distinct word count, centred on a typical length."""
    lengths = hashes.value_lengths().to_numpy()
    return np.column_stack([np.ones(len(lengths)), np.log((lengths + 1) / 200)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _select_predictive_words(
    bags: _Bags, truth: np.ndarray, rows: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the statistically significant words that at least triple the odds in `rows`, with smoothed log odds."""
    positive = bags.texts_with_each_word(rows & truth)
    total = bags.texts_with_each_word(rows)
    prior = ((rows & truth).sum() + 0.5) / (rows.sum() + 1)
    z_scores = (positive - prior * total) / np.sqrt(prior * (1 - prior) * (total + 1))
    selected = np.flatnonzero(
        (z_scores > 2.5) & (positive * (1 - prior) >= 3 * prior * (total - positive))
    )
    selected = selected[
        np.argsort(-z_scores[selected], kind="stable")[:MAX_WORDS_PER_CLASSIFIER]
    ]
    smoothed_rates = (positive[selected] + _PRIOR_TEXTS * prior) / (
        total[selected] + _PRIOR_TEXTS
    )
    return bags.vocabulary.take(selected), np.log(smoothed_rates / (1 - smoothed_rates))


def _fit(
    bags: _Bags, inputs: np.ndarray, truth: np.ndarray, rows: np.ndarray
) -> CategoryClassifier:
    """Fit a regularised logistic regression on the `rows` mask using projected Adam.

    Each word's weight is shrunk towards a multiple of its log odds, as in Wang and Manning, "Baselines and Bigrams"
    (2012), so it gets weight even if it only co-occurs with other predictive words. Word weights are constrained to be
    non-negative, so padding a text with benign words cannot cancel out toxic ones.
    """
    if not (rows & truth).any():
        return CategoryClassifier(
            pa.array([], pa.int64()),
            np.zeros(0),
            np.eye(inputs.shape[1])[0] * -np.log(rows.sum() + 100),
        )
    vocabulary, log_odds = _select_predictive_words(bags, truth, rows)
    text_idx, word_idx = bags.occurrences(vocabulary)
    dim = len(vocabulary)
    weights, first_moment, second_moment = np.zeros((3, dim + inputs.shape[1]))
    word_coef = weights[:dim]
    input_coef = weights[dim:]
    input_coef[0] = np.log((rows & truth).sum() / ((rows & ~truth).sum() + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        errors = (
            _sigmoid(
                np.bincount(text_idx, word_coef[word_idx], len(truth))
                + inputs @ input_coef
            )
            - truth
        ) * rows
        gradient = np.append(
            np.bincount(word_idx, errors[text_idx], dim)
            + word_coef
            - _MIN_ODDS_RATIO * log_odds.clip(0)
            + _L1_PENALTY,
            errors @ inputs + _INPUT_L2_PENALTY * input_coef,
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights -= (
            0.3
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / np.sqrt(second_moment + 1e-8)
        )
        word_coef.clip(0, out=word_coef)
    nonzero_idx = np.flatnonzero(word_coef)
    return CategoryClassifier(
        vocabulary.take(nonzero_idx), word_coef[nonzero_idx], input_coef
    )
