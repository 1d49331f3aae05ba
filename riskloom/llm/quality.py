"""Quality filtering by weak supervision.

Labelling functions (rules) vote for or against a document, or abstain. Expectation-maximisation
estimates each rule's accuracy from rule agreement across the corpus, without labels. Documents are
filtered on their posterior probability of being good, so failing one rule does not automatically
reject a document.

Documents are processed only with SQL expressions. Fitting needs just the document count per vote
pattern, a table of at most 3 ** len(rules) rows.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    exp,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskloom.llm.documents import (
    WORD_PATTERN,
    count_matches,
    covered_length,
    document_id,
    text_or_empty,
)
from riskloom.workspace import checkpoint

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on be by this "
    "der die das und ist von mit den ein eine nicht zu auf für sich "
    "le la les de des et un une du que est pour dans qui sur "
    "el los las y en del se por con no para es"
).split()


class LabellingFunction(NamedTuple):
    """A rule defined by SQL predicates on the quality signals. It abstains if neither matches."""

    name: str
    bad_if: str
    good_if: str = "false"


RULES = (
    LabellingFunction("symbols", "n_symbols > 0.1 * n_words"),
    LabellingFunction("capitals", "n_capitals > 0.3 * n_letters"),
    LabellingFunction("exclamations", "n_exclamations > 0.2 * n_words"),
    LabellingFunction(
        "letters", "n_letters < 0.8 * word_chars", "n_letters >= 0.93 * word_chars"
    ),
    LabellingFunction(
        "function_words",
        "n_words >= 30 AND n_function_words < 2",
        "n_function_words >= least(8, 0.1 * n_words)",
    ),
    LabellingFunction(
        "plain_words",
        "n_decorated_words > 0.2 * n_words",
        "n_decorated_words <= 0.05 * n_words",
    ),
    LabellingFunction(
        "sentence_ends",
        "n_ended_lines < 0.3 * n_lines",
        "n_ended_lines >= 0.8 * n_lines",
    ),
    LabellingFunction("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabellingFunction(
        "vocabulary", "n_distinct_words < least(0.3 * n_words, 3 * sqrt(n_words))"
    ),
    LabellingFunction(
        "word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
)


class LabelModel(NamedTuple):
    """The prior probability that a document is good, and the estimated accuracy of each rule."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes):
        """Return the log odds of being good, given votes of 1, -1 or 0 as a sequence or column."""
        weighted_votes = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    num_rules: int,
    prior_accuracy: float = 0.8,
    prior_votes: float = 10.0,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count per vote pattern.

    Each rule starts with ``prior_votes`` pseudo-counts at ``prior_accuracy``. This breaks the
    symmetry between the two classes and keeps estimates for low-coverage rules away from 0 and 1.
    """
    model = LabelModel(0.5, (prior_accuracy,) * num_rules)
    num_docs = sum(pattern_counts.values())
    for _ in range(max_iterations):
        expected_good, expected_correct = (
            0.0,
            [prior_accuracy * prior_votes] * num_rules,
        )
        vote_counts = [prior_votes] * num_rules
        for votes, count in pattern_counts.items():
            posterior = (1 + math.tanh(model.log_odds(votes) / 2)) / 2
            expected_good += count * posterior
            for i, vote in enumerate(votes):
                if vote:
                    vote_counts[i] += count
                    expected_correct[i] += count * (
                        posterior if vote > 0 else 1 - posterior
                    )
        accuracies = tuple(
            correct / total
            for correct, total in zip(expected_correct, vote_counts, strict=True)
        )
        previous = model
        model = LabelModel((expected_good + 1) / (num_docs + 2), accuracies)
        if math.dist((previous[0], *previous[1]), (model[0], *model[1])) < 1e-9:
            break
    return model


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by n-grams repeated within a text.

    Repeats are found by sorting each text's n-grams and comparing adjacent entries.
    """
    num_ngrams = size("words") - REPEAT_WINDOW + 1
    starts = when(num_ngrams > 0, sequence(lit(1), num_ngrams)).otherwise(array())
    ngrams = transform(
        starts, lambda pos: concat_ws(" ", F.slice("words", pos, REPEAT_WINDOW))
    )
    indexed = transform(
        "windows", lambda text, i: struct(text.alias("text"), i.alias("at"))
    )
    has_repeats = size(array_distinct("windows")) < size("windows")
    repeated_spans = expr(f"""sort_array(transform(
            filter(ordered, (w, no) ->
                w.text = get(ordered, no - 1).text OR w.text = get(ordered, no + 1).text),
            w -> struct(w.at AS start, w.at + {REPEAT_WINDOW} AS end)))""")
    return (
        df.withColumn("windows", ngrams)
        .withColumn(
            "ordered", when(has_repeats, sort_array(indexed)).otherwise(array())
        )
        .withColumn("n_repeat_words", covered_length(repeated_spans))
    )


def quality_signals(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts that rules can reference. Lines without a word are not counted."""
    text = col("text")
    tokenized = docs.select(document_id(), text_or_empty().alias("text")).select(
        "*",
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    word_chars = length(concat_ws("", "words"))
    punctuated_lines = F.filter(
        "lines", lambda line: right(line, lit(4)).rlike(r"[^!][.!?。][\"')]?\s*$")
    )
    signals = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_ended_lines": size(punctuated_lines),
        "n_letters": word_chars - count_matches(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_decorated_words": count_matches(
            text, r"[#*$%&|<>!=~^](?!\S)(?<![\p{L}\d]!)"
        ),
        "n_distinct_words": size(array_distinct("words")),
        "n_function_words": size(array_intersect("words", lit(FUNCTION_WORDS))),
    }
    signal_cols = (value.cast("long").alias(name) for name, value in signals.items())
    return _with_repeat_word_count(tokenized).select("doc_id", *signal_cols)


def score_quality(
    docs: DataFrame, rules: Sequence[LabellingFunction] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality and flag whether to keep it.

    Returns each row's ``doc_id``, signals, ``votes``, ``quality``, ``base_failed`` and ``kept``.
    ``quality`` is the posterior probability of being good. Texts that are too short or too
    repetitive are marked ``base_failed`` and never kept; others are kept if ``quality`` is at least
    ``threshold``. Null and empty texts have zero counts, get no votes and fail the base checks.
    Every row is scored and counted separately, including duplicates and rows with a null id.
    """
    votes = (
        expr(
            f"CASE WHEN n_words = 0 THEN 0 WHEN {bad_if} THEN -1 WHEN {good_if} THEN 1 ELSE 0 END"
        )
        for _, bad_if, good_if in rules
    )
    with_votes = checkpoint(quality_signals(docs)).withColumn("votes", array(*votes))
    pattern_counts = sorted(
        (tuple(row[0]), row[1]) for row in with_votes.groupBy("votes").count().collect()
    )
    model = fit_label_model(dict(pattern_counts), len(rules))
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        with_votes.withColumn(
            "quality", 1 / (1 + exp(-lit(model.log_odds(col("votes")))))
        )
        .withColumn("base_failed", expr(base_failed_sql))
        .withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
    )
