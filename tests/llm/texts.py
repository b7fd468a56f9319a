"""Shared helpers for the corpus tests. All texts, URLs and benchmark items in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from eventweir.llm.queries import sql_statement
from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Edge cases for tokenization, lowercasing and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's we'LL they're 'tis ''s  x\n\n y \u00a0z\u2028\x0b\x1c\x85 ",
    "ÉCOLE école İi ß 😀😀 e\u0301 ١٢٣ 漢字かな \x00\ufffd\U0010ffff",
    "<|endoftext|> a<|endoftext|><|endoftext|>b <|endoftext| ",
    '1234567 3.14 x2 !!!?? ... \\n "quoted"',
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator(random.Random):
    """Generate synthetic text in which multi-word n-grams do not repeat by chance."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def prose(self, n_sentences: int) -> str:
        endings = self.choices([". ", ". ", ", ", ".\n"], k=n_sentences)
        return "".join(
            self.text(self.randint(5, 14)).capitalize() + ending for ending in endings
        ).strip()

    def junk(self, n_words: int) -> str:
        repeated_word = self.text(1)
        styles = [
            lambda w: f"{w.upper()}!!",
            lambda w: f"{w}$$$",
            lambda w: f"{w} |",
            lambda w: repeated_word,
        ]
        return " ".join(map(self.choice(styles), self.words(n_words)))

    def reworded(self, text: str, n_substitutions: int) -> str:
        words = text.split(" ")
        for position in self.sample(range(len(words)), n_substitutions):
            words[position] = self.text(1)
        return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def build_ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def documents(spark, texts: Iterable[str | None]):
    """Create a documents DataFrame with sequential IDs starting at 0 and rows in a fixed random order."""
    rows = list(enumerate(texts))
    return create_df(spark, DOCUMENTS_SCHEMA, random.Random(0).sample(rows, len(rows)))


def read_texts(data_dir: str) -> dict[int, str]:
    return dict(
        collect_rows(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def run_reference_sql(job_name: str, **tables: pa.Table) -> list[tuple]:
    """Run a job's reference SQL on the given tables in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return collect_rows(connection.sql(sql_statement(job_name)).to_arrow_table())
