"""Extract strings and typed values from parsed JSON, and the raw text of object members."""

from riskloom.functions.sql import quoted

JSON_WHITESPACE = quoted(" \t\n\r")

# Sentinels that cannot occur in valid JSON, used as the member and key/value separators.
MEMBER_MARK, VALUE_MARK = "chr(1)", "chr(2)"

# RFC 8259 tokens, including leading whitespace. Any other character is a token by itself.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\[u][0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_TOKEN_PATTERN = quoted(
    rf"(?s)[ \t\n\r]*+(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|.)"
)
# Matches a complete array or object of strings (s) and other values (v), in reverse (stack) order.
_CLOSED_CONTAINER_PATTERN = quoted(
    r"^(?:\](?:[sv](?:,[sv])*+)?\[|\}(?:[sv]:s(?:,[sv]:s)*+)?\{)"
)


def decode_utf8(data: str) -> str:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(string({data}))"


def to_json_text(value: str) -> str:
    """Serialize a string, number or null as JSON."""
    return f"btrim(to_json(array({value})), '[]')"


def mark_top_level_delimiters(text: str) -> str:
    """Return a JSON object's raw body with top-level commas and colons replaced by sentinels.

    The result is null unless the trimmed ``text`` is an object. Token symbols are pushed onto a
    stack and each closed container is reduced to one symbol, so nesting depth is unlimited. This
    is slow and intended only for the rare rows that need it.
    """
    symbol = """CASE WHEN instr('{}[],:', core) > 0 THEN core
        WHEN length(core) > 1 THEN IF(startswith(core, '"'), 's', 'v')
        WHEN core >= '0' AND core <= '9' THEN 'v' ELSE '?' END"""
    tokens = f"""transform(regexp_extract_all({text}, {_TOKEN_PATTERN}, 0), written -> struct(
        written AS text,
        transform(array(btrim(written, {JSON_WHITESPACE})), core -> {symbol})[0] AS symbol))"""
    stack = "concat(token.symbol, seen.pile)"
    is_closing = "token.symbol IN ('}', ']')"
    next_state = f"""struct(
        seen.depth + int(token.symbol IN ('{{', '[')) - int({is_closing}) AS depth,
        IF({is_closing}, regexp_replace({stack}, {_CLOSED_CONTAINER_PATTERN}, 'v'), {stack}) AS pile,
        concat(seen.inside, CASE WHEN seen.depth = 0 OR seen.depth = 1 AND {is_closing} THEN ''
            WHEN seen.depth = 1 AND token.symbol = ',' THEN {MEMBER_MARK}
            WHEN seen.depth = 1 AND token.symbol = ':' THEN {VALUE_MARK}
            ELSE token.text END) AS inside)"""
    return f"""aggregate({tokens}, struct(0 AS depth, '' AS pile, '' AS inside),
        (seen, token) -> {next_state},
        seen -> IF(seen.pile = 'v' AND startswith({text}, '{{'), seen.inside, NULL))"""


def deduplicate_map_entries(json_map: str) -> str:
    """Return the entries of a parsed JSON map, keeping the last occurrence of each key."""
    keys = f"map_keys({json_map})"
    entries = f"map_entries({json_map})"
    is_last = f"NOT array_contains(slice({keys}, at + 2, size({json_map})), entry.key)"
    return (
        f"IF(size(array_distinct({keys})) = size({json_map}), {entries},"
        f" filter({entries}, (entry, at) -> {is_last}))"
    )


def json_number(variant: str) -> str:
    """Extract a finite JSON number as a double. Quoted numbers and other types become null.

    This casts the JSON text, which is a bare numeric literal only for finite numbers.
    Casting the variant directly would be slower and would also coerce strings and booleans.
    """
    return f"try_cast(to_json({variant}) AS DOUBLE)"


def json_integer(variant: str) -> str:
    """Extract a 32-bit JSON integer. ``41.0`` and ``"41"`` become null."""
    value = f"try_cast(to_json({variant}) AS INT)"
    return f"IF(schema_of_variant({variant}) = 'BIGINT', {value}, NULL)"
