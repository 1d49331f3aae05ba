"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "size",
    "lines",
    "spans",
    "block",
    "fingerprint",
    "a.b",
)
_SYLLABLES = ("ka", "lo", "mi", "su", "ré", "ño", "ti", "ba", "Zu", "ße", "語")

Row = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` space-separated words from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Build rows with null, empty, blank, repetitive and long texts, duplicates and null IDs."""
    texts = [None, "", " \t\n\n\n\x0b\x0c\r", "one", "A b   İ ẞ 😀 \x00 z", "a " * 3000]
    texts += ["x" * 5000, generate_text(1, 40_000)]
    duplicate = (first_id + 100, generate_text(2, 60))
    null_id_rows = [
        (None, generate_text(2, 60)),
        (None, generate_text(3, 30)),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (duplicate[0], generate_text(4, 20)),
        *null_id_rows,
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], sources: list | None = None
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows`` that also has ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(sources or ["web"] * len(rows), pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def read_sample_rows(
    data_dir: str, table: str = "documents", *columns: str
) -> list[tuple]:
    """Read a sample table as tuples of ``columns``, defaulting to ``doc_id`` and ``text``."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))
