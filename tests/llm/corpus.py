"""Synthetic test texts and brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row member keys bucket kept size copies line lot group cleaned others seed rate count "
    "text_key position part host clique n_words start length a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "é\u00a0É 🚀\x00",
    "a b",
    "a b a b a b",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ré", "su", "ten", "vo", "wy", "ß", "ur", "pa", "ne"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, f"doc_id long, text string{extra_schema}", rows)
    )


def find_connected_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict:
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
