"""Strict parsing of string columns that should contain exactly one JSON object.

``from_json`` alone is too permissive: it ignores trailing content after the first value and skips
syntax errors inside fields. To detect trailing content, a sentinel member, ``seal``, is inserted
before the last brace. The parser only reaches it if that brace closes the first value. The sentinel
is a hash of the text, so the input cannot supply its own. Errors inside fields are reported in the
corrupt-record column.

``from_json`` also reformats numbers and fails on deep nesting and duplicate nested keys. A regex
detects the few rows that may be affected, and their values are normalised to plain strings before
parsing.
"""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import DataFrame

from riskloom.functions.json_values import (
    JSON_WHITESPACE,
    MEMBER_MARK,
    VALUE_MARK,
    deduplicate_map_entries,
    mark_top_level_delimiters,
    to_json_text,
)
from riskloom.functions.sql import is_in, eval_once, quoted
from riskloom.schema import ddl

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'damage')"
)
_IS_OBJECT = "parsed.seal = string(xxhash64(unclosed)) AND parsed.damage IS NULL"


class ReadMode(Enum):
    """How to parse a key's value. JSON null maps to SQL NULL in every mode."""

    TEXT = "a string's content, or any other value as written"
    DECIMAL = (
        "as TEXT, but a short decimal may come in another spelling of the same number"
    )
    NUMBER = "a variant, for json_number and json_integer"
    JSON = "JSON text of an equal value"


def _needs_normalization(read_modes: Mapping[str, ReadMode]) -> str:
    """Build a predicate for whether ``bare`` may hold nested values or numbers parsing would alter."""
    patterns = [r"\s*+(?:[\[{]|-0(?!\.)|-?[\d.]{1,15}+[\d.eE])"]
    if ReadMode.TEXT in read_modes.values():
        exclude_non_text = "".join(
            f'(?<!"{key}":)'
            for key, mode in read_modes.items()
            if mode != ReadMode.TEXT
        )
        patterns.append(rf'(?=\s*+-?\d++\.)(?<=["\s]:){exclude_non_text}')
    # Most values are strings, so skip them early with a negative lookahead.
    pattern = f':(?! ?")(?:{"|".join(patterns)})'
    return f"endswith(bare, '}}') AND bare RLIKE {quoted(pattern)}"


def _normalize_json_sql(read_modes: Mapping[str, ReadMode]) -> str:
    """Build SQL that makes the values in ``bare`` safe to parse and drops its closing brace."""

    def has_read_mode(target_mode: ReadMode) -> str:
        matching_keys = [key for key, mode in read_modes.items() if mode == target_mode]
        key_name = "from_json(concat('[', pair[0], ']'), 'array<string>')[0]"
        return is_in(key_name, matching_keys) if matching_keys else "false"

    value = f"btrim(pair[1], {JSON_WHITESPACE})"
    normalized = f"""CASE WHEN {value} = 'null' THEN {value}
        WHEN {has_read_mode(ReadMode.NUMBER)} THEN IF({value} RLIKE '^-?[0-9]{{1,15}}$', {value},
            {to_json_text(f"try_cast({value} AS DOUBLE)")})
        WHEN startswith({value}, '"') AND NOT {has_read_mode(ReadMode.JSON)} THEN {value}
        ELSE {to_json_text(value)} END"""
    members = (
        f"array_remove(split({mark_top_level_delimiters('bare')}, {MEMBER_MARK}), '')"
    )
    pairs = f"transform({members}, member -> split(member, {VALUE_MARK}))"
    return f"concat('{{', array_join(transform({pairs}, pair -> pair[0] || ':' || {normalized}), ','))"


def _with_parsed_json(
    df: DataFrame, text: str, read_modes: Mapping[str, ReadMode]
) -> DataFrame:
    unclosed = f"""CASE WHEN is_rare THEN {_normalize_json_sql(read_modes)}
        WHEN endswith(bare, '}}') THEN btrim(left(bare, length(bare) - 1), {JSON_WHITESPACE}) END"""
    comma = "IF(unclosed = '{', '', ',')"
    with_sentinel = (
        f"""concat(unclosed, {comma}, '"seal":', string(xxhash64(unclosed)), '}}')"""
    )
    field_types = {
        key: "variant" if mode in (ReadMode.NUMBER, ReadMode.JSON) else "string"
        for key, mode in read_modes.items()
    }
    schema = quoted(ddl({**field_types, "seal": "string", "damage": "string"}))
    return (
        df.selectExpr("*", f"btrim({text}, {JSON_WHITESPACE}) AS bare")
        .selectExpr("*", f"{_needs_normalization(read_modes)} AS is_rare")
        .selectExpr(*df.columns, "is_rare", f"{unclosed} AS unclosed")
        .selectExpr(
            "*",
            f"{eval_once(f'from_json({with_sentinel}, {schema}, {_STRICT_JSON_OPTIONS})')} AS parsed",
        )
    )


def with_json_object(
    df: DataFrame,
    name: str,
    text: str,
    read_modes: Mapping[str, ReadMode],
    all_keys: str | None = None,
) -> DataFrame:
    """Parse the top-level keys in ``read_modes`` from ``text`` into the struct column ``name``.

    The struct is null unless ``text`` is a JSON object. Keys must match exactly, and duplicate keys
    take their last value. If set, ``all_keys`` names an extra column listing the object's keys.
    """

    def build_field_expr(key: str) -> str:
        as_json = (
            f"IF(is_rare, string(parsed.{key}), nullif(to_json(parsed.{key}), 'null'))"
        )
        return (
            f"{as_json} AS {key}"
            if read_modes[key] == ReadMode.JSON
            else f"parsed.{key}"
        )

    new_cols = {name: f"struct({', '.join(map(build_field_expr, read_modes))})"}
    if all_keys:
        new_cols[all_keys] = "json_object_keys(concat(unclosed, '}'))"
    return _with_parsed_json(df, text, read_modes).selectExpr(
        *df.columns,
        *(
            f"IF({_IS_OBJECT}, {sql}, NULL) AS {alias}"
            for alias, sql in new_cols.items()
        ),
    )


def with_json_entries(df: DataFrame, name: str, text: str) -> DataFrame:
    """Filter to rows whose ``text`` is a JSON object, and add its (key, value) array as ``name``.

    Intended for auditing keys: numeric values may not keep their original formatting.
    """
    members = "from_json(concat(unclosed, '}'), 'map<string,string>')"
    return (
        _with_parsed_json(df, text, {})
        .filter(_IS_OBJECT)
        .selectExpr(*df.columns, f"{eval_once(members)} AS {name}")
        .selectExpr(*df.columns, f"{deduplicate_map_entries(name)} AS {name}")
    )
