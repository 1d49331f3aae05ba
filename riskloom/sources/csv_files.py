"""CSV I/O. Source columns are resolved from each file's own header and read as strings."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession

from riskloom.functions.sql import array, is_in, aliased_columns, quoted, string_array
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.ordered import preceding_rows_window
from riskloom.schema import RECORD_FIELDS, REQUIRED_FIELDS, TABLES, ddl
from riskloom.sources.tables import output_writer
from riskloom.workspace import checkpoint

# RFC 4180, preserving whitespace. Nulls are written as empty fields and empty strings as "".
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default nullValue (the empty string), Spark would also read "" as null. This sentinel
# uses Unicode noncharacters, which are reserved for internal use.
_READ_DIALECT = {**_DIALECT, "nullValue": "\ufdd0\uffff\ufdd0"}

_RAW_COLUMNS = tuple(TABLES["raw_transactions"])
_HEADER_CELL = r',("(?:[^"]|"")*+"|[^,]*+)'


class Delivery(NamedTuple):
    """The result of reading a batch of CSV files."""

    rows: DataFrame
    """Records from the accepted files, in the ``raw_transactions`` schema."""
    refused_files: DataFrame
    """The ``file`` and the ``missing_fields`` of each file whose header lacks a required field."""
    empty_files: DataFrame
    """Each ``file`` that is empty or contains only a header."""


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header from its LF-delimited lines.

    Returns one row per file with its column count (``width``), ``missing_fields``, indexes of the
    known columns (``places``), ``has_rows`` flag and line separator (``line_end``).
    """
    header_expr = "substring_index(first_line, chr(13), 1)"
    has_bare_cr = "contains(btrim(first_line, chr(13)), chr(13))"
    lf_or_crlf = "IF(endswith(first_line, chr(13)), chr(13), '') || chr(10)"
    cells_expr = (
        f"regexp_extract_all(concat(',', {header_expr}), {quoted(_HEADER_CELL)})"
    )
    column_indexes = array(
        f"int(array_position(names, '{name}')) - 1" for name in _RAW_COLUMNS
    )
    return (
        lines.filter(
            "_metadata.file_block_start = 0 AND btrim(value, ' ' || chr(13)) != ''"
        )
        .selectExpr(
            "_metadata.file_path AS file",
            "monotonically_increasing_id() AS id",
            "value",
        )
        .groupBy("file")
        .agg(
            *aliased_columns(
                first_line="trim(LEADING chr(13) FROM min_by(value, id))",
                lines="count(*)",
            )
        )
        .selectExpr(
            "*", f"""transform({cells_expr}, name -> btrim(name, '"')) AS names"""
        )
        .selectExpr(
            "file",
            "size(names) AS width",
            f"sort_array(array_except({string_array(REQUIRED_FIELDS)}, names)) AS missing_fields",
            f"{column_indexes} AS places",
            f"IF({has_bare_cr}, chr(13), {lf_or_crlf}) AS line_end",
            f"lines > 1 OR {has_bare_cr} AS has_rows",
        )
    )


def _read_cells(
    spark: SparkSession, path: str, width: int, **options: object
) -> DataFrame:
    """Read each record as a ``cells`` array, with its ``file`` and split offset ``part_start``."""
    # These names only avoid a header mismatch warning for files in the standard column order.
    columns = [
        *RECORD_FIELDS[:width],
        *(f"cell_{i}" for i in range(len(RECORD_FIELDS), width)),
    ]
    return (
        spark.read.options(**_READ_DIALECT, **options)
        .schema(ddl(dict.fromkeys(columns, "string")))
        .csv(path, header=True, recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS part_start",
            f"{array(columns)} AS cells",
        )
    )


def _read_multiline_cells(
    spark: SparkSession, path: str, width: int, headers: DataFrame
) -> DataFrame:
    """Read files grouped by line separator, since auto-detection also alters field values."""
    files_by_sep = dict(
        headers.groupBy("line_end")
        .agg(*aliased_columns(files="collect_list(file)"))
        .collect()
    )

    def read_group(line_sep: str) -> DataFrame:
        df = _read_cells(spark, path, width, multiLine=True, lineSep=line_sep)
        return (
            df.filter(is_in("file", files_by_sep[line_sep]))
            if len(files_by_sep) > 1
            else df
        )

    return reduce(DataFrame.union, map(read_group, files_by_sep or ["\n"]))


def _find_empty_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find files with no records, using the file listing because scans skip zero-byte files."""
    listing = pa.table({"file": pa.array(lines.inputFiles(), pa.string())})
    normalized_path = "regexp_replace(file, '^([a-z0-9]+):///', '$1:/') AS file"
    input_files = lines.sparkSession.createDataFrame(listing).selectExpr(
        normalized_path
    )
    return input_files.subtract(headers.filter("has_rows").selectExpr(normalized_path))


def _with_line_numbers(records: DataFrame) -> DataFrame:
    """Fill in missing line numbers without sorting the files. The header counts as line 1."""
    split_keys = ["file", "part_start"]
    # IDs are consecutive within a file split. Checkpoint so both sides of the join see the same IDs.
    indexed_df = checkpoint(
        records.selectExpr("*", "monotonically_increasing_id() AS id")
    )
    preceding_count = (
        f"coalesce(sum(records) {preceding_rows_window(['file'], 'part_start')}, 0)"
    )
    offsets = (
        indexed_df.groupBy(*split_keys)
        .agg(*aliased_columns(first_id="min(id)", records="count(*)"))
        .selectExpr(*split_keys, f"2 + {preceding_count} - first_id AS shift")
    )
    return indexed_df.join(broadcast_if_small(offsets), split_keys).selectExpr(
        "* EXCEPT (line_no)", "coalesce(line_no, id + shift) AS line_no"
    )


def read_delivery(spark: SparkSession, path: str, multiline: bool = True) -> Delivery:
    """Read all CSV files at or under ``path``. Column order may differ between files.

    ``source_file``, ``line_no`` and ``folder`` are read from the file if it has those columns, and
    are otherwise derived from the file path and record position. Multiline CSV files are not
    splittable; if no field contains line breaks, pass ``multiline=False`` to split large files.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    headers = broadcast_if_small(_parse_headers(lines))
    valid_headers = headers.filter("size(missing_fields) = 0")
    width, all_have_line_no = valid_headers.selectExpr(
        "coalesce(max(width), 1)",
        f"count_if(places[{_RAW_COLUMNS.index('line_no')}] < 0) = 0",
    ).first()
    column_exprs = {
        name: f"get(cells, places[{i}])" for i, name in enumerate(_RAW_COLUMNS)
    }
    read_cells = (
        partial(_read_multiline_cells, headers=headers) if multiline else _read_cells
    )
    records = (
        read_cells(spark, path, width)
        .join(valid_headers, "file")
        .selectExpr(
            "file",
            "part_start",
            f"coalesce({column_exprs['source_file']}, file) AS source_file",
            f"try_cast({column_exprs['line_no']} AS BIGINT) AS line_no",
            f"coalesce({column_exprs['folder']}, split_part(file, '/', -2)) AS folder",
            *(f"{column_exprs[field]} AS {field}" for field in RECORD_FIELDS),
        )
    )
    return Delivery(
        (records if all_have_line_no else _with_line_numbers(records)).select(
            *_RAW_COLUMNS
        ),
        headers.filter("size(missing_fields) > 0").select("file", "missing_fields"),
        _find_empty_files(lines, headers),
    )


def write_csv(df: DataFrame, path: str) -> int:
    """Write CSV with headers, overwriting ``path``, and return the row count observed on write."""
    observation = Observation()
    observed_df = df.observe(observation, *aliased_columns(rows="count(*)"))
    output_writer(observed_df, path).options(**_DIALECT).csv(path, header=True)
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``write_csv`` output as strings. A header not matching ``columns`` is an error."""
    return (
        spark.read.options(**_READ_DIALECT)
        .schema(ddl(dict.fromkeys(columns, "string")))
        .csv(path, header=True, multiLine=True, enforceSchema=False)
    )
