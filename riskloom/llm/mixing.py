"""Weighted source mixing, with each shard an unbiased sample of the mix.

Each source's documents are concatenated in a seeded random order, repeated until its target is
reached, and split into blocks. The shard range is bisected recursively, and the sources' exact
block quotas are divided between the halves by multivariate hypergeometric sampling. Each shard then
takes its own range of each source's permuted blocks and shuffles its documents.

Everything is a SQL expression, and all randomness comes from seeded hashes. The mix is therefore
deterministic across reruns, task retries and input partitionings.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.documents import (
    WORD_PATTERN,
    count_matches,
    document_key,
    text_or_empty,
)
from riskloom.operators.lookups import broadcast_if_small
from riskloom.operators.ordered import assign_range_slices, with_running_aggregates
from riskloom.workspace import checkpoint

# A prime larger than any source's block count, so modular multiplication permutes the blocks.
_PERMUTING_PRIME = 2_654_435_761
# Beyond this many standard deviations from the mean, probabilities are below double precision.
_MAX_STDDEVS = 12
_LEVELS_PER_STAGE = 8


@dataclass(frozen=True)
class MixSettings:
    """Sampling budget and shard layout.

    The mix has ``budget`` times the corpus word count and samples each document at most
    ``max_repeats`` times. It has ``min_shards`` shards, or more if a shard would otherwise exceed
    ``shard_blocks`` blocks of ``block_words`` words.
    """

    budget: float = 1.5
    max_repeats: int = 2
    block_words: int = 2048
    shard_blocks: int = 2048
    min_shards: int = 32
    seed: int = 42


class MixPlan(NamedTuple):
    """The sampling plan for a mix, without the document texts.

    ``documents`` has each distinct document's ``member`` key, ``size`` and number of ``rows``,
    with its source's ``source_size`` and ``target``. ``draws`` has one row per sampled copy of a
    ``member``, with its ``copy`` number, ``shard`` and ``position`` in that shard.
    """

    documents: DataFrame
    draws: DataFrame


def _source_key() -> Column:
    """Build a null-safe join key for the source that sorts by code point, nulls last."""
    name = col("source").cast("string")
    return struct(name.isNull().alias("unnamed"), name.alias("name")).alias("origin")


def _member_key() -> Column:
    return struct(document_key(), _source_key()).alias("member")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(_source_key()).distinct()
    cycle_idx = (row_number().over(Window.orderBy("origin")) - 1) % len(cycle)
    weight = array(*(lit(float(value)) for value in cycle))[cycle_idx]
    return sources.select(col("origin.name").alias("source"), weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in order of their cap-to-weight ratio. Treating each prefix
    of that order as saturated gives a candidate level (words per unit weight) for the remaining
    sources, and the highest candidate is the final level.
    """
    max_weights = weights.groupBy(_source_key()).agg(
        F.max(col("weight").cast("double")).alias("w")
    )
    sources = sizes.join(max_weights, "origin", "left").selectExpr(
        "origin",
        "source_size",
        "IF(w > 0 AND NOT isnan(w), w, 0) AS weight",
        f"IF(w > 0 AND NOT isnan(w), source_size * {settings.max_repeats}, 0) AS most",
    )
    saturation_order = Window.orderBy(try_divide("most", "weight"), "origin")
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * float(settings.budget)
    remaining_words = budget - F.sum("most").over(running_window) + col("most")
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    target = least(
        col("most").cast("double"), F.max("level").over(full_window) * col("weight")
    )
    return levels.select(
        "origin",
        row_number().over(saturation_order).alias("no"),
        "source_size",
        target.alias("target"),
    )


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample a hypergeometric count, deterministically for a given ``seed``.

    Returns the number of successes in ``draws`` draws without replacement from ``total`` items, of
    which ``successes`` count as a success. Log probabilities are accumulated from the ratios of
    consecutive probabilities, and the Gumbel-max trick gives an exact sample.
    """
    mean = draws.cast("double") * successes / greatest(total, lit(1))
    max_deviation = _MAX_STDDEVS * (sqrt(mean) + 2)
    min_count = greatest(lit(0), draws + successes - total, floor(mean - max_deviation))
    max_count = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_p: Column, best_score: Column, count: Column) -> Column:
        return struct(
            log_p.alias("log_p"), best_score.alias("best"), count.alias("count")
        )

    def update_argmax(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        gumbel_score = acc["log_p"] - ln(-ln(uniform))
        numerator = (successes - count).cast("double") * (draws - count)
        denominator = (count + 1.0) * (total - successes - draws + count + 1)
        return make_state(
            acc["log_p"] + ln(numerator / denominator),
            greatest(gumbel_score, acc["best"]),
            when(gumbel_score > acc["best"], count).otherwise(acc["count"]),
        )

    initial_state = make_state(lit(0.0), lit(-math.inf), min_count)
    return aggregate(sequence(min_count, max_count), initial_state, update_argmax)[
        "count"
    ]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Bisect each node's ``shards``, sampling the left child's block count for each source."""
    left_shards = expr("shards div 2")
    total_blocks = expr("aggregate(quotas, 0L, (sum, quota) -> sum + quota.blocks)")

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return struct(
            population.alias("left"), draws.alias("wanted"), counts.alias("counts")
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        source_seed = xxhash64(lit(seed), "shard", "shards", quota["no"])
        count = sample_hypergeometric(
            quota["blocks"], acc["left"], acc["wanted"], source_seed
        )
        return transform(
            array(count),
            lambda num_sampled: make_state(
                acc["left"] - quota["blocks"],
                acc["wanted"] - num_sampled,
                array_append(acc["counts"], num_sampled),
            ),
        )[0]

    left_blocks = call_function("div", total_blocks * left_shards, col("shards"))
    final_state = aggregate(
        "quotas",
        make_state(total_blocks, left_blocks, array().cast("array<long>")),
        sample_source,
    )
    quotas_sql = "zip_with(quotas, counts, (q, n) -> struct(q.no AS no, {} AS first, {} AS blocks))"
    children_sql = f"""inline(array(
        struct(shard, shards div 2 AS shards, {quotas_sql.format("q.first", "n")} AS quotas),
        struct(shard + shards div 2 AS shard, shards - shards div 2 AS shards,
            {quotas_sql.format("q.first + n", "q.blocks - n")} AS quotas)))"""
    children = (
        nodes.withColumn("counts", final_state["counts"])
        .selectExpr(children_sql)
        .filter("shards > 0")
    )
    return children.withColumn(
        "quotas", expr("filter(quotas, quota -> quota.blocks > 0)")
    )


def shard_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Distribute each source's ``blocks`` across shards whose sizes differ by at most one block.

    Each output row assigns ``blocks`` blocks of source ``no`` to ``shard``, starting at rank
    ``first``.
    """
    quota = expr("struct(no, 0L AS first, bigint(blocks) AS blocks)")
    root = quotas.agg(sort_array(collect_list(quota)).alias("quotas"))
    nodes = root.selectExpr("0L AS shard", f"{num_shards}L AS shards", "quotas")
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = checkpoint(nodes).repartition("shard")
    return checkpoint(nodes).repartition("shard").select("shard", inline("quotas"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan which documents to sample, how many times, and into which shard positions.

    ``docs`` must also have a ``source`` column, and ``weights`` maps ``source`` to ``weight``. Null
    is treated as a regular source. Sources without a positive weight are not sampled, and a source
    with several weights uses the highest. Documents are never split, so a source misses its target
    by at most half a document; documents without words are never sampled. Rows with the same id,
    text and source are counted and sampled separately. Only steps with one row per source run in a
    single task.
    """
    word_count = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
    distinct_docs = checkpoint(
        docs.select(_member_key(), word_count)
        .groupBy("member", "size")
        .agg(F.count("*").alias("rows"))
    ).selectExpr("*", "member.origin", "size * rows AS words")
    source_sizes = distinct_docs.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    quota = ceil(col("target") / settings.block_words)
    sources = broadcast_if_small(
        source_targets(source_sizes, weights, settings).withColumn("blocks", quota)
    )
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    num_shards = max(
        settings.min_shards, math.ceil(total_blocks / settings.shard_blocks)
    )
    assignments = shard_quotas(sources, num_shards, settings.seed).filter("blocks > 0")
    assignments = assignments.selectExpr(
        "shard", "no", "explode(sequence(first, first + blocks - 1)) AS rank"
    )

    documents = distinct_docs.join(sources, "origin")
    sort_key = struct(xxhash64(lit(settings.seed), "member"), "member")
    sliced = assign_range_slices(
        documents.filter("size > 0").withColumn("lot", sort_key), ["no"], "lot"
    )
    copies = with_running_aggregates(
        sliced, ["no"], "lot", "sum", ["words"]
    ).selectExpr(
        "*", f"explode(sequence(0, rows * {settings.max_repeats} - 1)) AS copy"
    )
    midpoint = expr(
        "copy div rows * source_size + words_before + (copy % rows + 0.5D) * size"
    )
    block_idx = floor(midpoint / settings.block_words)
    shift = pmod(xxhash64(lit(settings.seed), "origin"), col("blocks"))
    rank = ((block_idx * _PERMUTING_PRIME + shift) % col("blocks")).alias("rank")
    sampled = copies.filter(midpoint < col("target")).select(
        "member", "copy", "no", rank
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(settings.seed), "copy", "member"), "member", "copy"
    )
    # Force a sort-merge join: Spark underestimates the exploded block rows and would broadcast.
    draws = sampled.join(assignments.hint("merge"), ["no", "rank"]).select(
        "member",
        "copy",
        "shard",
        (row_number().over(shard_window) - 1).alias("position"),
    )
    return MixPlan(
        documents.select("member", "size", "rows", "source_size", "target"), draws
    )


def mix_report(plan: MixPlan) -> DataFrame:
    """Report how each input row was sampled.

    Returns its size, its source's size and target, the number of words sampled (``taken``) and the
    shard and position of each copy (``places``).
    """
    placements = sort_array(collect_list(struct("copy", "shard", "position")))
    sampled = plan.draws.join(plan.documents.select("member", "rows"), "member")
    row_placements = sampled.groupBy("member", expr("copy % rows AS row_no")).agg(
        placements.alias("places")
    )
    input_rows = plan.documents.selectExpr(
        "*", "explode(sequence(0, rows - 1)) AS row_no"
    )
    return input_rows.join(row_placements, ["member", "row_no"], "left").selectExpr(
        "member.key.doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(array_size(places), 0) AS taken",
        "member.origin.name AS source",
        "coalesce(places, array()) AS places",
    )


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one ``docs`` row per draw, partitioned by ``shard`` and sorted by ``position``.

    The ``copy``, ``shard`` and ``position`` columns replace any input columns of the same names.
    """
    plan_cols = ["copy", "shard", "position"]
    keyed_docs = docs.drop(*plan_cols).select(_member_key(), struct("*").alias("row"))
    sampled = keyed_docs.dropDuplicates(["member"]).join(
        checkpoint(plan.draws), "member"
    )
    sharded = sampled.select("row.*", *plan_cols).repartition("shard")
    return sharded.sortWithinPartitions("shard", "position")
