"""Line deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from riskloom.llm.documents import WORD_PATTERN, document_key, keyed_rows, text_or_empty
from riskloom.workspace import checkpoint


def _windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``key``, first ``line_no`` and 128-bit ``digest`` of each window with a word."""
    lines = docs.select(document_key(), split(text_or_empty(), "\n").alias("lines"))

    def hash_window(start: Column) -> Column:
        window = array_join(F.slice("lines", start, window_lines), "\n")
        return when(window.rlike(WORD_PATTERN), unhex(md5(window)))

    num_windows = size("lines") - window_lines + 1
    digests = when(
        num_windows > 0, transform(sequence(lit(1), num_windows), hash_window)
    )
    windows = lines.select("key", posexplode(digests).alias("line_no", "digest"))
    return windows.filter("digest IS NOT NULL")


def _merged_spans(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows at sorted ``starts`` into ``(start, end)`` spans."""

    def is_boundary(start: Column, neighbour_idx: Column) -> Column:
        return coalesce(
            F.abs(start - get(starts, neighbour_idx)) > window_lines, lit(True)
        )

    return zip_with(
        F.filter(starts, lambda start, i: is_boundary(start, i - 1)),
        F.filter(starts, lambda start, i: is_boundary(start, i + 1)),
        lambda first, last: struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def repeated_line_spans(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the duplicate line ``spans`` of each document ``key`` that repeats earlier windows.

    Digests are shuffled instead of text. Partial aggregation reduces a frequent window to one row
    per task when finding its first occurrence, and adaptive query execution can split skewed
    partitions in the join back.
    """
    windows = checkpoint(_windows(docs, window_lines))
    position = struct(col("key.doc_id").isNull().alias("unnamed"), "key", "line_no")
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("times")
    )
    repeated_digests = checkpoint(
        digest_stats.filter("times > 1").select("digest", "first")
    )
    duplicates = windows.join(repeated_digests, "digest").filter(
        position != col("first")
    )
    starts = duplicates.groupBy("key").agg(
        sort_array(collect_set("line_no")).alias("starts")
    )
    return starts.select(
        "key", _merged_spans(col("starts"), window_lines).alias("spans")
    )


def _split_and_filter_lines(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each input ``row`` with its ``lines``, duplicate ``spans`` and ``kept`` lines."""
    joined = keyed_rows(docs).join(
        checkpoint(repeated_line_spans(docs, window_lines)), "key", "left"
    )
    with_spans = joined.select(
        "row",
        split(col("row.text").cast("string"), "\n").alias("lines"),
        coalesce("spans", array()).alias("spans"),
    )
    retained_segments = zip_with(
        array_prepend(col("spans.end"), 0),
        array_append(col("spans.start"), size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    return with_spans.withColumn("kept", flatten(retained_segments))


def deduplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each window of ``window_lines`` consecutive lines.

    Returns each row's ``doc_id``, remaining ``text``, ``n_lines``, ``n_removed`` and removed
    ``spans`` (zero-based line numbers, end exclusive). Lines are split on LF and compared exactly.
    Occurrences are ordered by id (nulls last) and then by line, so duplicates within a document are
    also removed. Windows are matched against the original input. Windows without a word and texts
    shorter than a window never match.

    A null text has no lines and stays null. Rows with the same id and text count as one document
    and get identical results; rows that share only an id are ordered by text hash.
    """
    n_lines, n_kept = (coalesce(array_size(name), lit(0)) for name in ("lines", "kept"))
    return _split_and_filter_lines(docs, window_lines).select(
        col("row.doc_id").cast("long").alias("doc_id"),
        array_join("kept", "\n").alias("text"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - n_kept).cast("long").alias("n_removed"),
        "spans",
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return ``docs`` with each text deduplicated as in ``deduplicate_lines``.

    Documents that lose all their words to deduplication are dropped.
    """
    text = array_join("kept", "\n")
    retained_row = when(
        (size("spans") == 0) | exists("kept", lambda line: line.rlike(WORD_PATTERN)),
        array(col("row").withField("text", text)),
    )
    # Avoid a filter: predicate pushdown would move it below the projections and re-split each text.
    return _split_and_filter_lines(docs, window_lines).select(inline(retained_row))
