"""The "toxic" words in these tests are made-up placeholders."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ordertide.llm import queries, toxicity
from ordertide.llm.toxicity import score_toxicity, train_toxicity_chain
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, with_conflicting_columns
from tests.support import collect_dicts, make_df

LABELLED_SCHEMA = "doc_id long, text string, rude int, menacing int, severe int"
CATEGORIES = ["rude", "menacing", "severe"]
NEUTRAL_WORDS = [
    prefix + suffix
    for prefix in "bcdfghjklm"
    for suffix in ("aa", "ee", "ii", "oo", "uu", "ao", "ei")
]


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        rude = int(rng.random() < 0.3)
        menacing = int(rng.random() < 0.3)
        tokens = rng.choices(NEUTRAL_WORDS, k=rng.randint(3, 40))
        tokens += rng.sample(["zork", "blarg", "snerk"], rude) + rng.sample(
            ["grax", "vrum", "thok"], menacing
        )
        rows.append((doc_id, " ".join(tokens), rude, menacing, rude * menacing))
    return make_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def chain(labelled):
    return train_toxicity_chain(labelled, labelled.filter("doc_id < 600"), CATEGORIES)


def test_chain_generalizes_per_category_and_uses_upstream_predictions(labelled, chain):
    rows = collect_dicts(score_toxicity(labelled.filter("doc_id >= 600"), chain))
    for category in CATEGORIES:
        assert (
            np.mean(
                [(row["toxicity"][category] >= 0.5) == row[category] for row in rows]
            )
            > 0.98
        )
    assert (chain.links["severe"].input_weights[-2:] > 1).all()


def test_downstream_classifiers_train_on_out_of_fold_predictions(spark, monkeypatch):
    def make_unique_word(number: int) -> str:
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    # Each text appears eight times. Its label can only be memorized, so out-of-fold predictions must not recover it.
    rows = [
        (
            n,
            " ".join(make_unique_word(n // 8) + suffix for suffix in "xyz"),
            int(n // 8 % 25 == 0),
            0,
            0,
        )
        for n in range(4_000)
    ]
    docs_df = make_df(spark, rows, LABELLED_SCHEMA)
    original_fit = toxicity._fit
    fit_inputs = []
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda *args: fit_inputs.append(args[1]) or original_fit(*args),
    )
    chain = train_toxicity_chain(docs_df, docs_df, ["rude", "severe"])
    assert score_toxicity(docs_df, chain).filter("toxicity.rude > 0.5").count() == 160
    assert fit_inputs[-1][:, -1].max() < 0.2


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        queries.read_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    chain = train_toxicity_chain(docs_df, labels_df.filter("doc_id % 4 > 0"), ["toxic"])
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(avg(col("is_toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.9
    assert flag_rate_by_label[0] < 0.01


def test_edge_case_texts_long_texts_and_conflicting_columns(spark, chain):
    texts = [*EDGE_CASE_TEXTS, *["baa cee " * 200_000 + "ZORK!"] * 2]
    rows = collect_dicts(
        score_toxicity(
            with_conflicting_columns(
                make_docs_df(spark, texts), "toxicity", "is_toxic"
            ),
            chain,
        )
    )
    assert [row["is_toxic"] for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        True,
    ]
    assert rows[0]["toxicity"] == dict.fromkeys(CATEGORIES, 0.0)


@pytest.mark.parametrize(
    "rows", [[], [(None, "zork", 1, 1, 1), (1, None, 1, 1, 1), (2, "zork", None, 1, 1)]]
)
def test_chain_without_training_examples_flags_nothing(spark, rows):
    docs_df = make_df(spark, rows, LABELLED_SCHEMA)
    scored_rows = collect_dicts(
        score_toxicity(docs_df, train_toxicity_chain(docs_df, docs_df, CATEGORIES))
    )
    assert [row["is_toxic"] for row in scored_rows] == [False] * len(rows)
