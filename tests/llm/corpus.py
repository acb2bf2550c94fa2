"""Test data builders. All texts, labels and vectors in these tests are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import frame

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row_key",
    "_row_key",
    "Fact",
    "record",
    "key",
    "size",
    "node",
    "position",
    "n",
    "a.b",
]


def random_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate random text with a heavily skewed, Zipf-like word distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def edge_case_documents() -> list[tuple]:
    """Return rows with null and duplicate ids, and null, empty, blank, huge and duplicate texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\v\f"),
        (904, random_text(904, 150_000)),
        (905, "x" * 100_000),
        (906, "É é 語 😀 \x00 \x1c"),
        (907, random_text(907, 60)),
        (907, random_text(907, 60)),
        (908, random_text(908, 60)),
        (908, random_text(909, 60)),
        (None, random_text(910, 60)),
        (None, None),
        (-(2**63), "lowest"),
    ]


def make_documents(rows: Iterable[Sequence], extra_ddl: str = "") -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id`, `text`, extra and conflicting columns."""
    return with_conflicting_columns(
        frame(rows, f"doc_id long, text string {extra_ddl}").repartition(3)
    )


def make_embeddings(rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        frame(rows, "vec_id long, embedding array<double>").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def count_rows_by(df: DataFrame, *columns: str, keeps_others: bool = False) -> Counter:
    """Count rows by `columns`. With `keeps_others`, assert the conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert not keeps_others or all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    return Counter(tuple(row[name] for name in columns) for row in rows)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
