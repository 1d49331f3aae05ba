"""Test dictionary encoding and word lookup against Python's built-in collections."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom.llm.words import WordIndex, dictionary_encode_words


def make_edge_case_words(count):
    """Generate random byte strings covering empty words, prefixes, NUL bytes and hash collisions."""
    rng = random.Random(count)
    return [
        bytes(rng.choices(b"\x00!ab\xa0\xff", k=rng.randint(0, 11)))
        for _ in range(count)
    ]


def make_sliced_array(words):
    return pa.array([b"before", *words, b"after"])[1:-1]


@pytest.mark.parametrize("count", [0, 1, 200_000])
def test_dictionary_encoding_assigns_one_index_per_distinct_word(count):
    words = make_edge_case_words(count)
    dictionary, indices = dictionary_encode_words(make_sliced_array(words))
    assert sorted(dictionary.to_pylist()) == sorted(set(words))
    assert dictionary.take(indices).to_pylist() == words


@pytest.mark.parametrize(
    ("known_count", "count"), [(0, 50), (50, 0), (100_000, 200_000)]
)
def test_word_index_matches_dict_lookup(known_count, count):
    vocabulary = sorted(set(make_edge_case_words(known_count)))
    words = make_edge_case_words(count)
    positions = {word: position for position, word in enumerate(vocabulary)}
    actual = WordIndex(make_sliced_array(vocabulary)).find(make_sliced_array(words))
    assert actual.tolist() == [positions.get(word, -1) for word in words]


def test_short_vocabulary_words_skip_string_hashing(monkeypatch):
    sizes, index_in = [], pc.index_in
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda x, value_set: sizes.append(len(x)) or index_in(x, value_set),
    )
    vocabulary = [b"word%d" % i for i in range(1000)]
    assert WordIndex(make_sliced_array(vocabulary)).find(
        make_sliced_array(vocabulary)
    ).tolist() == list(range(1000))
    assert sum(sizes) < 10
