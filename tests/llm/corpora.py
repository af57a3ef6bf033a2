"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    """_value _value_ _variant _result _numbers _earlier _blob _findings
    variant row node root content line number start spans score""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 nul\x00 \x1c\x85\xa0 not blank",
    "Größe 😀 中文 é   İ",
    "a" * 3000,
    "la " * 700,
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, DOCUMENT_SCHEMA)


def add_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each internal column name, with that name as its value."""
    return docs.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def assert_colliding_columns_preserved(
    rows: list, replaced: Iterable[str] = ()
) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in {*INTERNAL_COLUMN_NAMES} - {*replaced}
    )


def read_stored_rows(data_dir: str, table: str, columns: str = "*") -> list[tuple]:
    return duckdb.sql(
        f"SELECT {columns} FROM '{data_dir}/{table}.parquet' ORDER BY 1"
    ).fetchall()


class TextGenerator:
    """Generates random text that is deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        letters = "abcdefghijklmnopqrstuvwxyzéß"
        lengths = self.random.choices(range(2, 11), k=count)
        return ["".join(self.random.choices(letters, k=length)) for length in lengths]

    def prose(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.prose(1)
        return " ".join(words)

    def patchwork(self, count: int) -> list[str]:
        """Generate texts from random, overlapping excerpts of a few source texts."""
        sources = [self.words(300) for _ in range(3)]

        def sample_excerpt() -> str:
            start = self.random.randrange(250)
            excerpt = self.random.choice(sources)[
                start : start + self.random.randrange(5, 120)
            ]
            return " ".join(excerpt + self.words(self.random.randrange(4)))

        return ["\n".join(sample_excerpt() for _ in range(3)) for _ in range(count)]
