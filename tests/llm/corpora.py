"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Edge cases: null, empty, blank, unusual whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "a b\x1cc\x00d",
    "\vtwo\fwords\r",
    "é 😀 É",
]
# Names that the operators use for their own columns, and some that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "size",
    "node",
    "place",
    "spans_0",
    "digest_0",
    "a.b",
    "c d",
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a two-partition ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def random_words(seed: int, num_words: int, vocabulary: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def make_near_duplicate(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random deletions, substitutions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"new{seed}"] * rng.randrange(2)
    return words


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
