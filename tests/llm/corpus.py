"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "x",
    "123 456",
    "\u00a0\u2028\x85\x1c",
    "𝔘😀 e\u0301",
    "a\x00b",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output and temporary columns, plus one with a dot in its name."""
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "_record", "a.b"))
    )


def store(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: Path, table: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    return connection.sql(statement).fetchall()


def random_words(rng: random.Random, length: int, vocab_size: int = 5_000) -> list[str]:
    """Generate random words with a highly skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return edited


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
