"""Small test corpora and reference implementations of operator logic. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

SYLLABLES = "ka lo mi ne ru sa ti vo ze pa qué öl an er in st".split()
# Column names the operators use themselves, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """id row label score predicted features metadata shard slot curve_index start end count
    kept component bucket ids removed part key cuts weight file _metadata _other_doc_id
    text_hash""".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random pseudo-words in which trigrams rarely repeat."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows(first_id: int = 10**12) -> list[tuple[int | None, str | None]]:
    """Return null, blank, tiny, binary and very long texts, plus a duplicate row and a null ID."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "a",
        "A",
        "a b",
        "É é İ ß 字 🙂",
        "\x00",
        "\x00\x00",
    ]
    texts += ["x" * 30_000, "again " * 3_000, random_text(rng, 200_000)]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        (-(2**63), "least id"),
        (2**63 - 1, "last id"),
        rows[5],
        (None, "no id"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding extra columns."""
    docs_df = make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return docs_df.withColumns(
        {"n_chars": F.length("text").cast("long"), **extra_columns}
    )


def rows_with_ids(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Drop rows with null IDs and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def reference_words(text: str) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.encode().lower().split()


def reference_shingles(words: list, width: int) -> set[tuple]:
    """Return distinct `width`-word shingles. A shorter, non-empty input forms a single shingle."""
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC: the probability that a random positive outscores a random negative."""
    is_positive = np.array(list(labels)) == 1
    ranks = pd.Series(list(scores)).rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
