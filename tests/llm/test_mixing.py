"""Test mixture targets against iterative redistribution, exact quota splits and unbiased sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import queries
from riskloom.llm.mixing import (
    MixSettings,
    cyclic_weights,
    sample_hypergeometric,
    mix_report,
    materialize_mix,
    plan_mix,
    shard_quotas,
)
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)


def expected_mixture_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if shares[name] > 2 * sizes[name]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(report, rows):
    doc_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in report) == Counter(
        doc_sizes
    )
    sizes = defaultdict(list)
    sampled_words = Counter()
    for row in report:
        sizes[row.source].append(row.size)
        sampled_words[row.source] += row.taken
    targets = expected_mixture_targets(
        {source: sum(word_counts) for source, word_counts in sizes.items()}
    )
    for row in report:
        assert row.taken in (0, row.size, 2 * row.size)
        assert row.source_size == sum(sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= max(sizes[row.source]) / 2


def test_sample_mix_meets_targets(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, medium_dir).collect(), rows)


def test_edge_case_mix_is_independent_of_partitioning(spark, as_on_a_cluster):
    rows = [
        (i, generate_text(i, 1 + i * 7 % 400)) for i in range(300)
    ] + make_edge_case_rows()
    names = ["hot", "hot", None, "", "Z", "￿", "😀"]
    sources = [
        "blank" if not split_words(text) else names[len(text) % 7] for _, text in rows
    ]
    docs = documents(spark, rows, sources)
    settings = MixSettings(block_words=300, min_shards=5)
    weights = cyclic_weights(docs, (3, 1, 2))
    mix, repartitioned_mix = (
        plan_mix(df, weights, settings) for df in (docs, docs.repartition(7))
    )
    report = mix_report(mix).collect()
    assert_meets_targets(
        report, [(*row, name) for row, name in zip(rows, sources, strict=True)]
    )

    mixed_df = materialize_mix(docs, repartitioned_mix)
    placements = collect_row_counts(mixed_df, "doc_id", "shard", "position")
    assert mixed_df.columns == [*docs.columns, "copy", "shard", "position"]
    assert placements == Counter(
        (r.doc_id, p.shard, p.position) for r in report for p in r.places
    )
    for shard in range(5):
        positions = sorted(
            placement[2] for placement in placements if placement[1] == shard
        )
        assert positions and positions == list(range(len(positions)))


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs = documents(
        spark, [(i, "a b c") for i in range(4)], ["in", "zero", "null", "absent"]
    )
    weight_rows = [("in", 1), ("zero", 0), ("null", None)]
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    sampled_words = dict(
        collect_row_counts(
            mix_report(plan_mix(docs, weights)), "source", "taken"
        ).keys()
    )
    assert sampled_words == {"in": 6, "zero": 0, "null": 0, "absent": 0}


@pytest.mark.parametrize("shards", [1, 13, 300])
def test_quotas_split_exactly_into_balanced_shards(spark, shards):
    quotas = {1: 50_000, 2: 700, 3: 0, 4: 1, 5: 9_000}
    quotas_df = spark.createDataFrame(quotas.items(), "no int, blocks long")
    allocations = shard_quotas(quotas_df, shards, seed=1).collect()
    ranks, sizes = defaultdict(list), Counter()
    for shard, source_id, first_rank, blocks in allocations:
        ranks[source_id] += range(first_rank, first_rank + blocks)
        sizes[shard] += blocks
    assert all(
        sorted(ranks[source_id]) == list(range(blocks))
        for source_id, blocks in quotas.items()
    )
    assert (
        set(sizes) == set(range(shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population, draws = (lit(value).cast("long") for value in (14, 20, 9))
    histogram = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(successes, population, draws, col("id")))
        .count()
    )
    empirical_pmf = {k: count / 20_000 for k, count in histogram.collect()}
    expected_pmf = {
        k: math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        for k in range(3, 10)
    }
    assert empirical_pmf == pytest.approx(expected_pmf, abs=0.01)
