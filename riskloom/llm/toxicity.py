"""Toxicity scoring with a bidirectional GRU over word and character n-gram embeddings.

Each word is represented by its embedding concatenated with the summed embeddings of its character
n-grams. The network scores every overlapping window of a text, and the text gets the maximum window
score. The model is trained in NumPy on a bounded sample of labelled texts; scoring needs no shuffle.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from riskloom.llm import recurrent
from riskloom.llm.adam import Adam, Weights
from riskloom.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    lengths_to_offsets,
    sliding_uint64_view,
    flatten_to_bytes,
    parent_indices,
    concat_ranges,
    split_words,
    iter_text_blocks,
)
from riskloom.llm.documents import document_id, document_key, text_or_empty
from riskloom.llm.sharing import broadcast_by_value

TOXICITY_THRESHOLD = 0.7
WINDOW_WORDS = 40
WINDOW_STRIDE = 32
NGRAM_BYTES = (5, 8)

_SAMPLE_SCHEMA = pa.schema(
    {"lot": pa.int64(), "text": pa.string(), "toxic": pa.int32()}
)
_BLOCK_BYTES = 4 << 20
_WINDOWS_PER_BATCH = 512
# Embeddings are initialised from the posterior odds that a feature is a toxicity marker. These are
# the prior log odds and the assumed fraction of texts with a marker that are labelled clean.
_MARKER_LOG_ODDS = -9.0
_MISS_RATE = 0.02
# Regularisation: embedding dropout for words whose n-grams signal toxicity, and Gaussian input noise.
_WORD_DROPOUT = 0.3
_INPUT_NOISE = 0.05


@dataclass(frozen=True)
class ToxicitySettings:
    """Training sample limits, network dimensions and training hyperparameters."""

    max_toxic_texts: int = 2_000
    max_clean_texts: int = 6_000
    max_bytes_per_class: int = 20 << 20
    min_feature_texts: int = 3
    embedding_size: int = 4
    units: int = 8
    steps: int = 240
    batch_texts: int = 32
    learning_rate: float = 0.02
    seed: int = 42


class Embedding(NamedTuple):
    """An embedding table with one row per key and a final zero row for out-of-vocabulary keys."""

    keys: pa.Array
    vectors: np.ndarray

    def rows(self, values: pa.Array) -> np.ndarray:
        """Return the embedding row index of each value."""
        return pc.index_in(values, self.keys).fill_null(len(self.keys)).to_numpy()


class TokenizedTexts(NamedTuple):
    """Texts encoded as indices into the ``words`` vocabulary, plus each word's character ``ngrams``."""

    word_nos: np.ndarray
    bounds: np.ndarray
    words: pa.Array
    ngrams: pa.Array
    ngram_bounds: np.ndarray

    def windows(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows as columns of word ids, padded with -1, and per-text window offsets."""
        starts = self.bounds[text_ids]
        ends = self.bounds[text_ids + 1]
        extra_words = np.maximum(ends - starts - WINDOW_WORDS, 0)
        counts = 1 + (extra_words + WINDOW_STRIDE - 1) // WINDOW_STRIDE
        window_starts = np.repeat(starts, counts) + WINDOW_STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        positions = window_starts + np.arange(WINDOW_WORDS)[:, None]
        positions[positions >= np.repeat(ends, counts)] = -1
        return self.word_nos[positions], lengths_to_offsets(counts)


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and split on ASCII punctuation and whitespace. N-grams use space-padded words."""
    words, offsets = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    encoded = words.dictionary_encode()
    vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    data, word_offsets = flatten_to_bytes(
        pc.binary_join_element_wise("", vocabulary, "", " ")
    )
    counts = np.maximum(np.diff(word_offsets) - min(NGRAM_BYTES) + 1, 1)
    starts = concat_ranges(word_offsets[:-1], counts)
    bytes_left = np.repeat(word_offsets[1:], counts) - starts
    prefixes = sliding_uint64_view(data)[starts]
    ngram_codes = [
        prefixes >> (64 - 8 * np.minimum(bytes_left, size)).astype(np.uint64)
        for size in NGRAM_BYTES
    ]
    ngrams = pa.array(np.stack(ngram_codes, axis=1).ravel())
    word_ids = np.append(encoded.indices.to_numpy(), np.int32(-1))
    return TokenizedTexts(
        word_ids,
        offsets,
        vocabulary,
        ngrams,
        lengths_to_offsets(counts * len(NGRAM_BYTES)),
    )


class ToxicityModel(NamedTuple):
    """Word and n-gram embeddings plus network weights, bounded in size by the training sample."""

    words: Embedding
    ngrams: Embedding
    network: Weights

    def inputs(
        self, word_rows: np.ndarray, ngram_rows: np.ndarray, ngram_offsets: np.ndarray
    ) -> np.ndarray:
        """Build the input vector of each word, with a final zero row for padding."""
        ngram_sums = np.add.reduceat(
            self.ngrams.vectors.take(ngram_rows, axis=0), ngram_offsets[:-1]
        )
        vectors = np.hstack((self.words.vectors[word_rows], np.tanh(ngram_sums)))
        return np.pad(vectors, ((0, 1), (0, 0)))

    def window_logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute the logit for each column of ``windows``."""
        batches = np.array_split(
            windows, -(-windows.shape[1] // _WINDOWS_PER_BATCH), axis=1
        )
        traces = (
            recurrent.forward(self.network, inputs.take(b, axis=0), b >= 0)
            for b in batches
        )
        return np.concatenate([trace.logits for trace in traces])

    def _worst_in_block(self, texts: pa.Array) -> np.ndarray:
        tokens = tokenize(texts)
        word_rows = self.words.rows(tokens.words)
        ngram_rows = self.ngrams.rows(tokens.ngrams)
        inputs = self.inputs(word_rows, ngram_rows, tokens.ngram_bounds)
        windows, offsets = tokens.windows(np.arange(len(texts)))
        return np.maximum.reduceat(self.window_logits(inputs, windows), offsets[:-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability: the maximum over its windows, without truncation."""
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        max_logits = np.hstack(
            [np.empty(0), *(self._worst_in_block(b["text"]) for b in blocks)]
        )
        return recurrent.sigmoid(max_logits)


def _deduplicate_by_minhash(
    tokens: TokenizedTexts, is_toxic: np.ndarray, rng: np.random.Generator
) -> list[int]:
    """Return the indices of texts sharing no word-trigram MinHash with an earlier text of their class.

    Near-duplicates of one toxic text would otherwise make all its rare words look toxic.
    """
    word_hashes = rng.integers(1 << 63, size=(len(tokens.words), 2), dtype=np.uint64)
    seen, unique_ids = set(), []
    for text_id, label in enumerate(is_toxic):
        hashes = word_hashes[
            tokens.word_nos[tokens.bounds[text_id] : tokens.bounds[text_id + 1]]
        ]
        shingles = (
            hashes + 3 * np.roll(hashes, 1, axis=0) + 5 * np.roll(hashes, 2, axis=0)
        )
        signature = {
            (label, minhash)
            for minhash in shingles.min(axis=0, initial=(1 << 64) - 1).tolist()
        }
        if seen.isdisjoint(signature):
            unique_ids.append(text_id)
        seen |= signature
    return unique_ids


def _initial_embedding(
    keys: pa.Array,
    doc_freqs: np.ndarray,
    toxic_fraction: float,
    settings: ToxicitySettings,
) -> Embedding:
    """Initialise embeddings for sufficiently frequent features from per-class document frequencies.

    One toxic word among thousands is too weak a signal for a randomly initialised network, so the
    first component is set to the evidence that the feature is a toxicity marker.
    """
    is_frequent = doc_freqs.sum(axis=0) >= settings.min_feature_texts
    log_ratios = np.log(
        [_MISS_RATE / (1 - toxic_fraction), (1 - _MISS_RATE) / toxic_fraction]
    )
    vectors = np.zeros((is_frequent.sum() + 1, settings.embedding_size), np.float32)
    vectors[:-1, 0] = np.tanh(
        np.logaddexp(0, _MARKER_LOG_ODDS + log_ratios @ doc_freqs[:, is_frequent]) / 4
    )
    return Embedding(keys.filter(is_frequent), vectors)


def _initial_model(
    tokens: TokenizedTexts,
    ids_by_class: list[np.ndarray],
    settings: ToxicitySettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    ngrams = tokens.ngrams.dictionary_encode()
    ngram_counts = np.diff(tokens.ngram_bounds)
    ngram_ids = ngrams.indices.to_numpy()
    word_doc_freqs = np.zeros((2, len(tokens.words)), np.int32)
    ngram_doc_freqs = np.zeros((2, len(ngrams.dictionary)), np.int32)
    for label, text_ids in enumerate(ids_by_class):
        for text_id in text_ids:
            word_ids = tokens.word_nos[
                tokens.bounds[text_id] : tokens.bounds[text_id + 1]
            ]
            text_ngram_ids = ngram_ids[
                concat_ranges(tokens.ngram_bounds[word_ids], ngram_counts[word_ids])
            ]
            word_doc_freqs[label, word_ids] += 1
            ngram_doc_freqs[label, text_ngram_ids] += 1
    # An n-gram only generalises if its toxic count exceeds what a single word accounts for.
    max_word_freqs = np.zeros_like(ngram_doc_freqs[1])
    np.maximum.at(max_word_freqs, ngram_ids, word_doc_freqs[1].repeat(ngram_counts))
    ngram_doc_freqs[1] -= max_word_freqs
    toxic_fraction = (word_doc_freqs[1].sum() + 1) / (word_doc_freqs.sum() + 2)
    return ToxicityModel(
        _initial_embedding(tokens.words, word_doc_freqs, toxic_fraction, settings),
        _initial_embedding(
            ngrams.dictionary, ngram_doc_freqs, toxic_fraction, settings
        ),
        recurrent.initial_weights(rng, 2 * settings.embedding_size, settings.units),
    )


def _augment_windows(
    windows: np.ndarray, anchors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each window and truncate about half, keeping the words at ``anchors``.

    This stops the network from overfitting to the position of toxic words or to text length.
    """
    sizes = np.maximum((windows >= 0).sum(axis=0), 1)
    offsets = np.arange(WINDOW_WORDS)[:, None]
    lengths = np.minimum(1 + rng.integers(2 * sizes), sizes)
    rotated = np.take_along_axis(
        windows, (anchors - rng.integers(lengths) + offsets) % sizes, axis=0
    )
    return np.where(offsets < lengths, rotated, -1)


class _Trainer:
    """Mini-batch trainer that represents each text by its highest-scoring window."""

    def __init__(
        self, model: ToxicityModel, tokens: TokenizedTexts, rng: np.random.Generator
    ) -> None:
        self._model = model
        self._tokens = tokens
        self._rng = rng
        self._word_rows = model.words.rows(tokens.words)
        self._ngram_rows = model.ngrams.rows(tokens.ngrams)
        self._ngram_counts = np.diff(tokens.ngram_bounds)
        self._optimiser = Adam(model.network)

    def step(
        self,
        text_ids: np.ndarray,
        labels: np.ndarray,
        learning_rate: float,
        is_warmup: bool,
    ) -> None:
        """Run one gradient step. Windows are ranked by embedding evidence in warm-up, then by logit."""
        model = self._model
        tokens = self._tokens
        rng = self._rng
        windows, offsets = tokens.windows(text_ids)
        word_ids, windows[windows >= 0] = np.unique(
            windows[windows >= 0], return_inverse=True
        )
        counts = self._ngram_counts[word_ids]
        ngram_rows = self._ngram_rows[
            concat_ranges(tokens.ngram_bounds[word_ids], counts)
        ]
        word_rows = self._word_rows[word_ids]
        dim = model.words.vectors.shape[1]
        inputs = model.inputs(word_rows, ngram_rows, lengths_to_offsets(counts))
        dropped = np.flatnonzero(
            rng.random(len(word_ids)) < _WORD_DROPOUT * inputs[:-1, dim]
        )
        inputs[dropped, :dim], word_rows[dropped] = 0, -1
        evidence = inputs[:, 0] + inputs[:, dim]
        if is_warmup:
            window_scores = evidence[windows].max(axis=0)
        else:
            window_scores = model.window_logits(inputs, windows)
        top_windows = windows[
            :, np.lexsort((-window_scores, parent_indices(offsets)))[offsets[:-1]]
        ]
        top_windows = _augment_windows(
            top_windows, evidence[top_windows].argmax(axis=0), rng
        )

        noisy_inputs = rng.normal(inputs[top_windows], _INPUT_NOISE).astype(np.float32)
        trace = recurrent.forward(
            model.network, noisy_inputs, top_windows >= 0, keep=True
        )
        d_logits = (recurrent.sigmoid(trace.logits) - labels) / len(labels)
        gradients, d_windows = recurrent.backward(model.network, trace, d_logits)
        self._optimiser.step(gradients, learning_rate)

        d_inputs = np.zeros_like(inputs)
        np.add.at(d_inputs, top_windows, d_windows)
        d_words, d_ngram_sums = np.hsplit(learning_rate * d_inputs[:-1], 2)
        d_ngram_sums *= 1 - inputs[:-1, dim:] ** 2
        np.subtract.at(model.words.vectors, word_rows, d_words)
        np.subtract.at(
            model.ngrams.vectors, ngram_rows, d_ngram_sums.repeat(counts, axis=0)
        )
        model.words.vectors[-1] = model.ngrams.vectors[-1] = 0


def train(
    texts: pa.Array, is_toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Train the model on class-balanced batches with hard negative mining.

    One false-positive window flags a whole text, and clean texts with such a window are rarely
    sampled. Each batch after warm-up therefore includes a false positive of the half-trained model.
    If either class is empty, training is skipped and every score is 0.5.
    """
    rng = np.random.default_rng(settings.seed)
    tokens = tokenize(texts)
    unique_ids = np.array(_deduplicate_by_minhash(tokens, is_toxic, rng), np.int64)
    ids_by_class = [unique_ids[~is_toxic[unique_ids]], unique_ids[is_toxic[unique_ids]]]
    model = _initial_model(tokens, ids_by_class, settings, rng)
    if not all(map(len, ids_by_class)):
        model.network["output"][:] = 0
        return model
    trainer = _Trainer(model, tokens, rng)
    hard_negatives = None
    for progress in np.linspace(0, 1, settings.steps, endpoint=False).tolist():
        batch = np.concatenate(
            [rng.choice(ids, settings.batch_texts // 2) for ids in ids_by_class]
        )
        if not (is_warmup := progress < 0.5):
            if hard_negatives is None:
                hard_negatives = ids_by_class[0][
                    model.score(texts.take(ids_by_class[0])) >= TOXICITY_THRESHOLD
                ]
            if len(hard_negatives):
                batch[0] = rng.choice(hard_negatives)
        trainer.step(
            batch, is_toxic[batch], settings.learning_rate * (1 - progress), is_warmup
        )
    return model


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _training_sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample distinct texts of each class in seeded hash order, up to the limits in ``settings``.

    Sampling uses only keys and sizes, so no text outside the sample is shuffled.
    """
    parsed_labels = labels.select(
        document_id(), col("toxic").try_cast("int").alias("toxic")
    )
    doc_labels = (
        parsed_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    candidates = (
        docs.select(
            document_id(), document_key(), octet_length(text_or_empty()).alias("size")
        )
        .join(doc_labels, "doc_id")
        .filter(col("size") <= settings.max_bytes_per_class)
        .groupBy(xxhash64(lit(settings.seed), "key.text_hash").alias("lot"))
        .agg(
            F.min("key").alias("key"),
            F.max("size").alias("size"),
            F.max("toxic").alias("toxic"),
        )
    )
    clean = (
        candidates.filter("toxic = 0").orderBy("lot").limit(settings.max_clean_texts)
    )
    toxic = (
        candidates.filter("toxic = 1").orderBy("lot").limit(settings.max_toxic_texts)
    )
    cumulative_bytes = expr("sum(size) OVER (PARTITION BY toxic ORDER BY lot)")
    with_cumulative_bytes = clean.union(toxic).withColumn("up_to", cumulative_bytes)
    # Safe to broadcast: at most max_clean_texts + max_toxic_texts keys.
    sampled_keys = broadcast(
        with_cumulative_bytes.filter(col("up_to") <= settings.max_bytes_per_class)
    )
    sample = docs.select(document_key(), _valid_text()).join(sampled_keys, "key")
    return sample.select("lot", "text", "toxic").distinct()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on documents whose ``doc_id`` appears in ``labels`` with ``toxic`` 0 or 1.

    Other labels and null ids are ignored, and a text with both labels counts as toxic. The result
    does not depend on row order or partitioning. Training runs on a bounded sample in a single
    task, and only the model is collected to the driver.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(
            [batch.cast(_SAMPLE_SCHEMA) for batch in batches], _SAMPLE_SCHEMA
        )
        sample = sample.sort_by("lot")
        words, ngrams, *rest = train(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, settings
        )
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {"model": [pickle.dumps([tuple(words), tuple(ngrams), *rest])]}
        )

    model_df = (
        _training_sample(docs, labels, settings)
        .repartition(1)
        .mapInArrow(fit, "model binary")
    )
    # Spark may not launch a task for an empty sample, so fall back to fitting on the driver.
    (model,) = model_df.toArrow()["model"] or next(fit(iter(())))["model"]
    words, ngrams, *rest = pickle.loads(model.as_py())
    return ToxicityModel(Embedding(*words), Embedding(*ngrams), *rest)


def _toxicity_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = broadcast_by_value(docs.sparkSession, model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return toxicity(_valid_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    The score depends only on the full text, so duplicate rows and null ids need no special
    handling. A text that is null or has no words is scored as one empty window.
    """
    scored = docs.select(
        document_id(), _toxicity_score_column(docs, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(_toxicity_score_column(docs, model) < threshold)
