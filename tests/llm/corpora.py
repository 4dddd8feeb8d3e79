"""Helpers for building small test corpora. All text, toxic words and personal data are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ba de ki lo mu na pe ri so tu va wé".split()
TOXIC_WORDS = ["grozzle", "snarfwit", "blurgen"]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = "row size score spans statistics n_tokens suspect salt node pool tokens ids length slot kept count".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def add_toxic_words(
    rng: random.Random, text: str, toxic_words: Sequence[str] = TOXIC_WORDS
) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(toxic_words))
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that must not affect results."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.coalesce(3).withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string, source string")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, label int")


def least_connected(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using naive set merging."""
    components = {vertex: {vertex} for vertex in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {vertex: min(component) for vertex, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
