"""Boolean trigram queries that every match of a regular expression satisfies (after Cox, 2012).

A trigram is three UTF-8 bytes, with A-Z lowercased, packed into an integer. A query is a trigram,
an ``AllOf`` or an ``AnyOf``. The empty ``AllOf`` matches every text.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import flatten_to_bytes, sorted_distinct

# Size limits for tracking a subpattern as the exact set of strings it can match.
_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 6


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: frozenset


Query = int | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else AnyOf(parts)


def _as_query(known: set[bytes] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3], "little") for i in range(len(text) - 2))
        for text in known
    )


def _analyze_char_class(members: list) -> set[bytes] | Query:
    code_points: list[int] = []
    for opcode, value in members:
        if opcode.name == "LITERAL":
            code_points.append(value)
        elif opcode.name == "RANGE" and value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return MATCH_ALL
    strings = {chr(code).encode(errors="surrogatepass").lower() for code in code_points}
    return strings if len(strings) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyze_element(opcode, value) -> set[bytes] | Query:
    """Return the set of strings a pattern element can match, or else a query they all satisfy."""
    match opcode.name:
        case "LITERAL":
            return _analyze_char_class([(opcode, value)])
        case "IN":
            return _analyze_char_class(value)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
        case "SUBPATTERN" if not value[1] & re.UNICODE:
            return _analyze_sequence(value[3])
        case "BRANCH":
            branches = [_analyze_sequence(branch) for branch in value[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats = value[0]
            max_repeats = value[1]
            body = _analyze_sequence(value[2])
            if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
                return body | {b""}
            return _as_query(body) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyze_sequence(elements: Iterable) -> set[bytes] | Query:
    strings, required = {b""}, []
    for analysis in (_analyze_element(*element) for element in elements):
        if (
            isinstance(analysis, set)
            and len(strings) * len(analysis) <= _MAX_EXACT_STRINGS
        ):
            strings = {prefix + suffix for prefix in strings for suffix in analysis}
        elif isinstance(analysis, set):
            strings, required = analysis, [*required, strings]
        else:
            strings, required = {b""}, [*required, strings, analysis]
    return _all_of(map(_as_query, [*required, strings])) if required else strings


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text in which ``pattern``, compiled as ASCII, matches."""
    return _as_query(_analyze_sequence(regex_syntax.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[int]:
    """Return all trigrams referenced by ``query``."""
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_in, query.parts))
    )


class TrigramIndex:
    """An inverted index from each of the given ``trigrams`` to a sorted posting list of text indices."""

    def __init__(self, texts: pa.Array, trigrams: set[int]) -> None:
        data, offsets = flatten_to_bytes(texts)
        lowercased = data.tobytes().lower() + bytes(4)
        targets = np.fromiter(trigrams, np.int64)
        prefix_filter = np.zeros(1 << 16, bool)
        prefix_filter[targets & 0xFFFF] = True
        positions = np.flatnonzero(
            prefix_filter.take(np.ndarray(len(data), "<u2", lowercased, strides=(1,)))
        )
        codes = np.ndarray(len(data), "<u4", lowercased, strides=(1,))[
            positions
        ] & np.int64(0xFFFFFF)
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        is_match = np.isin(codes, targets, kind="table") & (
            positions + 3 <= offsets[text_ids + 1]
        )
        self._postings = sorted_distinct(codes[is_match] << 32 | text_ids[is_match])
        self._size = len(texts)

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``."""
        if isinstance(query, int):
            start, end = np.searchsorted(self._postings, [query << 32, query + 1 << 32])
            return self._postings[start:end] & 0xFFFFFFFF
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        if isinstance(query, AnyOf):
            return sorted_distinct(np.concatenate(posting_lists))
        return (
            reduce(np.intersect1d, posting_lists)
            if posting_lists
            else np.arange(self._size)
        )
