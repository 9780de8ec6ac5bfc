"""Synthetic test documents: random text and edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.sources.literals import create_literal_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "fingerprint component_id node count row rank start length piece spans quality keep kept "
    "n_removed carried payload original anchor facts item_id _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuäé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_word(text: str, index: int, replacement: str = "changed") -> str:
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


EDGE_CASE_ROWS = [
    (-5, None),
    (0, ""),
    (1, " \t\n\r\n"),
    (2, "one"),
    (3, "Two\x0bWORDS"),
    (4, "İstanbul ΣΟΦΟΣ 中文。 é \U0001f600 nul\x00byte <|endoftext|> end"),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, "a smaller text"),
    (6, "the greater text"),
    (6, None),
    (7, generate_text(5, 40)),
    (8, generate_text(8, 100_000)),
    (9, "x" * 20_000),
    (2**63 - 1, "the largest id"),
    (None, "no id at all"),
]


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each document id to its text, handling nulls and duplicate ids as the operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple] | Mapping[int, str]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute connected components with a simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
