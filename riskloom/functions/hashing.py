"""Deterministic hashes for row identifiers, train/test splits and pseudonyms."""

from collections.abc import Iterable

from riskloom.functions.parsing import trim_whitespace
from riskloom.functions.sql import quoted

SPLIT_BUCKETS = 10_000
TOKEN_PREFIX = "psn_"
TOKEN_DIGITS = 24


def _hex_prefix_to_bigint(digest: str, num_digits: int) -> str:
    return f"bigint(conv(left({digest}, {num_digits}), 16, 10))"


def split_bucket(key: str, seed: int) -> str:
    """Assign a bucket in ``[0, SPLIT_BUCKETS)`` based only on the seed and key."""
    digest = f"md5(concat({quoted(str(seed))}, {key}))"
    return f"int({_hex_prefix_to_bigint(digest, 8)} % {SPLIT_BUCKETS})"


def row_hash(fields: Iterable[str]) -> str:
    """Compute a 60-bit hash of string fields, cast to decimal so large sums stay exact."""
    null_safe_fields = ", ".join(f"coalesce({field}, chr(0))" for field in fields)
    digest = f"sha2(concat_ws(chr(31), {null_safe_fields}), 256)"
    return f"CAST({_hex_prefix_to_bigint(digest, 15)} AS DECIMAL(28, 0))"


def request_id(run_id: str, key: str) -> str:
    """Build an ID that is unique per run and row, and stable across task retries."""
    return f"concat('req_', left(sha2(concat({quoted(run_id)}, '/', string({key})), 256), 32))"


def customer_token(customer_id: str, inner_pad: str, outer_pad: str) -> str:
    """Compute a trimmed ID's HMAC-SHA256 pseudonym from the key pads; null for an empty ID."""
    message = f"binary(nullif({trim_whitespace(customer_id)}, ''))"
    inner_digest = f"unhex(sha2(concat({inner_pad}, {message}), 256))"
    digest = f"sha2(concat({outer_pad}, {inner_digest}), 256)"
    return f"concat({quoted(TOKEN_PREFIX)}, left({digest}, {TOKEN_DIGITS}))"
