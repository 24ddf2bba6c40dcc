"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "score",
    "size",
    "shard",
    "split",
    "salt",
    "count",
    "label",
    "tokens",
    "copies",
    "root",
]
SYLLABLES = {
    "aa": ["the", "ing", "wh", "ly", "on", "st"],
    "bb": ["sch", "ung", "ö", "keit", "ß", "ein"],
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` words of one to five random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "aa", "web"),
    (1, generate_text(1, 60), "aa", "web"),
    (2, generate_text(2, 60, "bb"), "bb", "books"),
    (2, generate_text(3, 40), None, None),
    (3, None, "aa", "web"),
    (4, "", "bb", "blank"),
    (5, " \t\n\v\f\r ", None, "blank"),
    (6, "12 345 --- !!!", "aa", "web"),
    (7, "ÄB\u00a0Cd \u2003 é \U0001f600\x1f\x00", "bb", "Äpfel"),
    (-8, generate_text(4, 30_000), "aa", "books"),
    (9, "thewh" * 2_000, "aa", "web"),
    (10, "  " + generate_text(1, 60).replace(" ", "\n ") + "\t", "aa", None),
    (None, generate_text(2, 60, "bb"), "bb", "web"),
    (None, generate_text(5, 50), "aa", "web"),
    (None, None, None, None),
]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) tuples, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )
    return (
        spark.createDataFrame(table)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(partitions)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
