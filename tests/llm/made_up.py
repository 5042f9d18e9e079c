"""Test texts and tables. All generated data, including the low-quality and malformed examples, is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import collect_rows, sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "ÉCOLE école\u00a0no\u2003break\x1cnor\x85these \U0001f9b6\U0001f9b6 漢字 it's <|endoftext|> 12345\x00.",
    "\n\nleading and trailing space \r\n",
    "x" * 3000,
]

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key row _salt count keep_id kept shard slot size words lines length start ids host path layout payload root "
    "probe passage shingles spans entry whitened deviation pos prefix phrase a n rank"
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def make_prose(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text with eight words per sentence and five sentences per line."""
    rng = random.Random(str(seed))
    words = (f"w{rng.randrange(vocab_size)}" for _ in range(n_words))
    separators = (
        ".\n" if i % 40 == 39 else ". " if i % 8 == 7 else " " for i in range(n_words)
    )
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word replacements."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def _table(
    spark: SparkSession, rows: list[tuple], fields: dict[str, pa.DataType]
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("extra"))
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of doc_id, text and optionally lang, source and n_chars, plus ``CONFLICTING_COLUMNS``."""
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    return _table(spark, rows, {**fields, "n_chars": pa.int64()})


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of page_id, url and html, plus ``CONFLICTING_COLUMNS``."""
    return _table(
        spark, rows, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )


def benchmark(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of item_id and text, plus ``CONFLICTING_COLUMNS``."""
    return _table(spark, rows, {"item_id": pa.int64(), "text": pa.string()})


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of vec_id and embedding, plus ``CONFLICTING_COLUMNS``."""
    return _table(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )


def query_sample_tables(query: str) -> list[tuple]:
    """Run a DuckDB query against the sample tables and return its rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "labels", "benchmark", "embeddings"):
            conn.read_parquet(f"{sample_dir()}/{name}.parquet").create_view(name)
        return conn.sql(query).fetchall()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``. Multiple columns give tuple values."""
    rows = collect_rows(df.select(df.columns[0], *columns))
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
