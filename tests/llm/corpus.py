"""Builders for small test corpora. The text is synthetic, generated from random syllables."""

import random
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

_COMMON_WORDS = {
    "en": "the of and to in is it that".split(),
    "de": "der die und das zu ist von mit".split(),
}
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es".split(),
    "de": "ch ei ung sch ge be ver ä ü ie st au".split(),
}
_RARE_WORDS = {
    lang: ["".join(parts) for parts in product(syllables, repeat=3)]
    for lang, syllables in _SYLLABLES.items()
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "É é \N{NO-BREAK SPACE} \N{KELVIN SIGN} İ \x1c \x85 \x00 😀 #*$%&|<>",
    "same line\nsame line\nsame line\r\n \n \nsame line",
    "a a a a a b a a a",
    "x" * 70_000,
]


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate seeded random text with ten words per sentence and four sentences per line."""
    rng = random.Random(seed)
    words = [
        rng.choice((_COMMON_WORDS if rng.random() < 0.35 else _RARE_WORDS)[lang])
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_edge_case_rows(first_id: int = 900) -> list[tuple]:
    """Build edge-case document rows.

    Covers `EDGE_CASE_TEXTS` with null language and source, a very long text, a null ID, a duplicate row
    and a duplicate ID with different text.
    """
    rows = [
        (first_id + index, text, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (first_id + 51, generate_text(951), "en", "a")
    extra_rows = [
        (first_id + 50, generate_text(950, 20_000), "en", "a"),
        (None, generate_text(952), "en", "b"),
    ]
    return [
        *rows,
        *extra_rows,
        duplicate_row,
        duplicate_row,
        (first_id + 51, generate_text(953), "en", "b"),
    ]


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema: pa.Schema = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``rows``. Missing columns are null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        partitions
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns. Each holds its own name as a literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def in_order(rows) -> list[tuple]:
    """Return ``rows`` as tuples sorted with nulls first, matching `tests.builders.values`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_corpus_sql(sql: str, folder: Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the ``documents`` and ``embeddings`` tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return connection.sql(sql).to_arrow_table()
