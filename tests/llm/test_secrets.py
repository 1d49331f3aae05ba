"""Test that the trigram index has no false negatives. All credentials here are synthetic."""

import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from riskloom.llm.trigrams import TrigramIndex, trigram_query, trigrams_in
from tests.llm.corpora import documents

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
FULL_SCAN_RULES = (
    (
        "assign",
        rf"""(?ia)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)

_ATOMS = st.sampled_from(
    ["a", "bab", "aBb", "éa", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?i:AB)"]
)
patterns = st.recursive(
    _ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda alternatives: f"({'|'.join(alternatives)})"
        ),
        st.builds(
            "(?:{}){}".format, _ATOMS, st.sampled_from(["?", "*", "+", "{2}", "+?"])
        ),
    ),
    max_leaves=7,
)


def expected_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in FULL_SCAN_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def candidates(pattern, texts):
    query = trigram_query(pattern)
    return TrigramIndex(pa.array(texts), trigrams_in(query)).candidates(query).tolist()


@settings(deadline=None, max_examples=300, database=None)
@given(patterns, st.randoms(use_true_random=True))
def test_every_matching_text_is_a_candidate(pattern, rng):
    texts = [
        "".join(rng.choices(["a", "b", "bab", "aBb", "é", " "], k=n % 9))
        for n in range(200)
    ]
    matching = {i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)}
    assert matching <= set(candidates(pattern, texts))
