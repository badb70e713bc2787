"""Small test corpora. All texts, names and credentials are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "two  Words"),
    (9006, "É 🙂 no break　here \x00 nul 한국어 İß"),
    (9007, "a row that comes twice"),
    (9007, "a row that comes twice"),
    (9007, "another text under that id"),
    (None, "a row without an id"),
    (None, None),
    (-5, "12345 ?!"),
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row digest key node component_id kept spans start end kind term score merit text_id version"
).split()


def words(seed: int, count: int, alphabet: str = "abcdefghiklmnoprstuvé") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(
    seed: int, count: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    return " ".join(words(seed, count, alphabet))


def generate_overlapping_rows(
    seed: int, count: int, alphabet: Sequence[str], separator: str, max_span: int
) -> list[tuple]:
    """Generate rows with shuffled IDs whose texts mix random spans with copies of earlier spans."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        tokens = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(
                [
                    rng.choices(alphabet, k=max_span),
                    tokens,
                    *rng.sample(texts, bool(texts)),
                ]
            )
            start = rng.randint(0, len(source) // 2)
            tokens = tokens + source[start : start + rng.randint(0, max_span)]
        texts.append(rng.choice(texts) if texts and rng.random() < 0.1 else tokens)
    return list(zip(rng.sample(range(count), count), map(separator.join, texts)))


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a (doc_id, text, ...) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_df(spark, f"doc_id long, text string{extra_ddl}", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "dotted.name"], F.lit("extra"))
    )


def stored(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
