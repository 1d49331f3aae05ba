"""Scoring texts with a causal self-attention language model that is trained on the corpus itself.

The network reads subword ids and predicts the *class* of the next one; within its class, an id's
probability is its share of the corpus counts. That is a proper distribution over the whole
vocabulary, at the cost of a small softmax.

Training is one pass over all training tokens, on the executors, slice by slice. A slice is dealt
into shards, whose number grows with the corpus. Each shard takes mini-batch steps through all its
texts, and the next slice starts from the mean of their weights. Slices, shards and their order
follow from the texts, so the model does not depend on the cluster or the partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, when, xxhash64

from riskloom.llm.adam import Adam, Weights
from riskloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    run_offsets,
    iter_text_blocks,
)
from riskloom.llm.attention import (
    STRIDE,
    AttentionPass,
    ScratchBuffers,
    Windows,
    initial_weights,
)
from riskloom.llm.documents import KEY_SCHEMA, document_key, text_as_bytes
from riskloom.llm.sharing import broadcast_by_value
from riskloom.llm.subwords import SubwordTokenizer, eos_token_id, read_ranks, unpack_ids
from riskloom.workspace import checkpoint, staging

_TEXT_BLOCK_BYTES = 8 << 20
_ID_BLOCK_BYTES = 256 << 10
_CHUNKS_PER_MICROBATCH = 256
_PSEUDO_COUNT = 0.1
_CELLS_PER_LINE = 16

# The ids and bounds of one block of texts after the other.
type Blocks = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModelSettings:
    """The size of the network, and how its pass over the corpus is divided.

    A shard has about ``shard_tokens`` at most, and covers whatever it has in ``shard_steps``.
    """

    width: int = 16
    classes: int = 64
    slices: int = 4
    shard_tokens: int = 2_000_000
    shard_steps: int = 250
    learning_rate: float = 0.02
    seed: int = 42


class Vocabulary(NamedTuple):
    """For each subword id: its embedding row, its class and its log probability in that class."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, class_count: int) -> "Vocabulary":
        """Cut the ids, most frequent first, into classes that each take an even share of the rest.

        Ids that never occur share one embedding.
        """
        order = np.argsort(-counts, kind="stable")
        smoothed = counts + _PSEUDO_COUNT
        mass = np.append(0, np.cumsum(smoothed[order]))
        classes = np.empty_like(order)
        first = 0
        for class_no in range(class_count):
            classes[order[first:]] = class_no
            share = (mass[-1] - mass[first]) / (class_count - class_no)
            first = min(np.searchsorted(mass, mass[first] + share), len(order) - 1)
        rows = np.minimum(np.argsort(order), np.count_nonzero(counts))
        return cls(
            rows, classes, np.log(smoothed / np.bincount(classes, smoothed)[classes])
        )

    def windows(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[Windows, np.ndarray]:
        """Texts as chunks, and each text's bounds among them. The end id also opens a text."""
        chunk_bounds = lengths_to_offsets(-(-np.diff(bounds) // STRIDE))
        lengths = np.column_stack((np.diff(bounds), -np.diff(bounds) % STRIDE))
        shape = (-1, STRIDE)
        is_real = np.tile([True, False], len(lengths)).repeat(lengths.ravel())
        padded = np.full((chunk_bounds[-1] + 1) * STRIDE + 1, len(self.rows) - 1)
        padded[STRIDE + 1 :][is_real] = ids
        inputs = self.rows.take(padded[:-1]).reshape(shape)
        targets = self.classes.take(padded[STRIDE + 1 :]).reshape(shape)
        real = is_real.astype(np.float32).reshape(shape)
        opens = np.zeros(len(targets), bool)
        opens[chunk_bounds[:-1]] = True
        inputs[1:][opens, 0] = self.rows[-1]
        return Windows(inputs, targets, real, opens), chunk_bounds


def _iter_microbatches(windows: Windows) -> Iterator[Windows]:
    """Even parts, small enough for a pass over one to stay in the processor's cache."""
    chunks = len(windows.targets)
    size = math.ceil(chunks / math.ceil(chunks / _CHUNKS_PER_MICROBATCH))
    return (windows.part(first, size) for first in range(0, chunks, size))


class LanguageModel(NamedTuple):
    """A trained model. Its size is bounded by the subword vocabulary, whatever the corpus."""

    vocabulary: Vocabulary
    weights: Weights

    def scratch(self) -> ScratchBuffers:
        """Memory for all the passes of one task."""
        return ScratchBuffers(self.weights["embedding"].dtype)

    def log10_probabilities(
        self, ids: np.ndarray, bounds: np.ndarray, scratch: ScratchBuffers | None = None
    ) -> np.ndarray:
        """The log10 probability of each text, its end included."""
        windows, chunk_bounds = self.vocabulary.windows(ids, bounds)
        passes = (
            AttentionPass(self.weights, part, scratch)
            for part in _iter_microbatches(windows)
        )
        by_token = np.vstack([each.log_probabilities() for each in passes])
        of_classes = np.add.reduceat(
            by_token.ravel(), chunk_bounds[:-1] * STRIDE, dtype=np.float64
        )
        in_classes = np.add.reduceat(self.vocabulary.log_shares.take(ids), bounds[:-1])
        return (of_classes + in_classes) / math.log(10)

    def gradient_sums(
        self,
        windows: Windows,
        sums: Weights | None = None,
        scratch: ScratchBuffers | None = None,
    ) -> Weights:
        """The gradients of the negative log probability of ``windows``, added to any ``sums``."""
        sums = sums or {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for part in _iter_microbatches(windows):
            AttentionPass(self.weights, part, scratch).add_gradients(sums)
        return sums


def encode_texts(
    docs: DataFrame, is_training: Column, ranks: dict[bytes, int], slices: int
) -> DataFrame:
    """Each row's ``key``, its ``text`` as packed ids, and its ``slice_no``, -1 if held out."""
    shared = broadcast_by_value(docs.sparkSession, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = SubwordTokenizer(shared.value)
        for block in iter_text_blocks(batches, _TEXT_BLOCK_BYTES):
            ids, bounds = subwords.encode(block["text"])
            encoded = block.set_column(2, "text", binary_array(ids, bounds))
            yield encoded.append_column("n_subwords", pa.array(np.diff(bounds)))

    slice_no = when(is_training, pmod(xxhash64(document_key()), lit(slices))).otherwise(
        -1
    )
    texts = docs.select(document_key(), slice_no.alias("slice_no"), text_as_bytes())
    return texts.mapInArrow(
        encode, f"{KEY_SCHEMA}, slice_no long, text binary, n_subwords long"
    )


def _sum_over_partitions(
    encoded: DataFrame, size: int, vector_of: Callable[[Blocks], np.ndarray]
) -> np.ndarray:
    """Sum ``vector_of`` each partition's texts, a vector of a fixed ``size``."""
    cells = [f"cell_{no}" for no in range(_CELLS_PER_LINE)]

    def task_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = vector_of(
            unpack_ids(b["text"]) for b in iter_text_blocks(batches, _ID_BLOCK_BYTES)
        )
        lines = np.pad(vector, (0, -size % len(cells))).reshape(-1, len(cells))
        used = np.flatnonzero(lines.any(axis=1))
        yield pa.record_batch([used, *lines[used].T], ["line", *cells])

    schema = ", ".join(["line long", *(f"{cell} double" for cell in cells)])
    lines = encoded.select("text").mapInArrow(task_sum, schema)
    used, *sums = (
        column.to_numpy() for column in lines.groupBy("line").sum(*cells).toArrow()
    )
    total = np.zeros((-(-size // len(cells)), len(cells)))
    total[used] = np.column_stack(sums)
    return total.ravel()[:size]


def _train_on_shard(
    model: LanguageModel, blocks: Blocks, chunks: int, rates: np.ndarray
) -> np.ndarray:
    """Step through all ``chunks`` in even batches, one per rate. Count each embedding's uses."""
    optimiser = Adam(model.weights)
    uses = np.zeros(len(model.weights["embedding"]))
    seen, tokens, sums, scratch = 0, 0, None, model.scratch()
    for ids, bounds in blocks:
        windows, _ = model.vocabulary.windows(ids, bounds)
        uses += np.bincount(model.vocabulary.rows.take(ids), None, len(uses))
        # The step of each chunk and of the next block's first, as a batch may go on there.
        steps = (seen + np.arange(len(windows.targets) + 1)) * len(rates) // chunks
        for first, end in pairwise(run_offsets(steps[:-1]).tolist()):
            batch = windows.part(first, end - first)
            tokens, sums = tokens + int(batch.real.sum()), model.gradient_sums(
                batch, sums, scratch
            )
            if steps[end] > steps[first]:
                means = {name: total / tokens for name, total in sums.items()}
                optimiser.step(means, float(rates[steps[first]]))
                tokens, sums = 0, None
        seen += len(windows.targets)
    return uses


def _train_on_slice(
    model: LanguageModel, dealt: DataFrame, chunks: np.ndarray, rates: np.ndarray
) -> None:
    """Move the weights by the mean change of the shards, given each shard's number of ``chunks``.

    A shard counts by its tokens, and for an embedding by its uses of it. So what one shard learns
    about a rare subword is not watered down by those that never met it.
    """
    shared = broadcast_by_value(dealt.sparkSession, (model, chunks))

    def evidence(name: str, uses: np.ndarray) -> np.ndarray:
        return uses[:, None] if name == "embedding" else uses.sum()

    def uses_and_changes(blocks: Blocks) -> np.ndarray:
        start, sizes = shared.value
        own = start._replace(
            weights={name: value.copy() for name, value in start.weights.items()}
        )
        uses = _train_on_shard(
            own, blocks, sizes[TaskContext.get().partitionId()], rates
        )
        changes = (
            (own.weights[n] - start.weights[n]) * evidence(n, uses)
            for n in start.weights
        )
        return np.concatenate([uses, *(change.ravel() for change in changes)])

    shards = dealt.repartitionById(len(chunks), "shard_no").sortWithinPartitions(
        "lot", "key"
    )
    sizes = [
        len(model.weights["embedding"]),
        *(value.size for value in model.weights.values()),
    ]
    *cuts, size = np.cumsum(sizes)
    uses, *sums = np.split(_sum_over_partitions(shards, size, uses_and_changes), cuts)
    shared.destroy()
    for (name, value), total in zip(model.weights.items(), sums, strict=True):
        value += total.reshape(value.shape) / np.maximum(evidence(name, uses), 1)


def fit_language_model(
    encoded: DataFrame, id_count: int, settings: LanguageModelSettings
) -> LanguageModel:
    """Train on all rows of ``encode_texts`` given. Without any, the network stays as it starts."""

    def id_counts(blocks: Blocks) -> np.ndarray:
        return sum(
            (np.bincount(ids, None, id_count) for ids, _ in blocks), np.zeros(id_count)
        )

    counts = _sum_over_partitions(encoded, id_count, id_counts)
    vocabulary = Vocabulary.of(counts, settings.classes)
    rng = np.random.default_rng(settings.seed)
    weights = initial_weights(
        rng, vocabulary.rows.max() + 1, settings.width, settings.classes
    )
    model = LanguageModel(vocabulary, weights)

    shards = max(math.ceil(counts.sum() / settings.slices / settings.shard_tokens), 1)
    lot = xxhash64(lit(settings.seed), "key")
    dealt = encoded.withColumns(
        {"lot": lot, "shard_no": pmod(lot, lit(shards)).cast("int")}
    )
    sizes = dealt.groupBy("slice_no", "shard_no").agg(
        F.sum(ceil(col("n_subwords") / STRIDE))
    )
    chunks = np.zeros((settings.slices, shards), np.int64)
    for slice_no, shard_no, size in sizes.collect():
        chunks[slice_no, shard_no] = size

    steps = settings.slices * settings.shard_steps
    rates = np.split(
        np.linspace(settings.learning_rate, 0, steps, endpoint=False), settings.slices
    )
    for no in np.flatnonzero(chunks.any(axis=1)).tolist():
        _train_on_slice(
            model, dealt.filter(col("slice_no") == no), chunks[no], rates[no]
        )
    return model


def score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """The ``key``, ``n_subwords`` and log10 probability ``score`` of each encoded row."""
    shared = broadcast_by_value(encoded.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = shared.value.scratch()
        for block in iter_text_blocks(batches, _ID_BLOCK_BYTES):
            scores = shared.value.log10_probabilities(
                *unpack_ids(block["text"]), scratch
            )
            yield block.set_column(2, "score", pa.array(scores))

    texts = encoded.select("key", "n_subwords", "text")
    return texts.mapInArrow(score, f"{KEY_SCHEMA}, n_subwords long, score double")


def score_language(
    docs: DataFrame,
    is_training: Column,
    vocabulary_path: str | None = None,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Learn from the rows for which ``is_training`` holds, and score every row's whole text.

    Returns per row its ``key`` (``doc_id`` and text hash), ``n_subwords`` and ``score``, the log10
    probability. A null or wordless text is just its end token. A null ``is_training`` means false.
    Repeated rows are each learnt from and scored.
    """
    ranks = read_ranks(vocabulary_path)
    with staging(docs.sparkSession) as stage:
        encoded = stage(
            encode_texts(docs, is_training, ranks, settings.slices), "slice_no"
        )
        model = fit_language_model(
            encoded.filter("slice_no >= 0"), eos_token_id(ranks) + 1, settings
        )
        return checkpoint(score_encoded(encoded, model))
