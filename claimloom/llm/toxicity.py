"""Toxicity scoring with a GRU over overlapping sliding windows of a text.

Each word is represented by its word embedding concatenated with a subword embedding built from its
character trigrams and prefixes (*stems*), which handles inflected, misspelt and out-of-vocabulary
words. A text's score is the maximum over its windows, so a short toxic passage is not diluted by a
long text. Labels are per text, so training scores all windows and backpropagates through the
highest-scoring one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from claimloom.llm import gru
from claimloom.llm.core.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    rolling_hashes,
    run_bounds,
    slice_by_size,
    span_hashes,
)
from claimloom.llm.core.batches import CHUNK_BYTES, make_text_udf
from claimloom.llm.core.documents import sanitize_text
from claimloom.llm.core.learning import Adam, sigmoid
from claimloom.llm.core.samples import (
    TrainingSample,
    text_metadata_columns,
    draw_stratified_sample,
)
from claimloom.llm.core.texts import WordSpans, classify_chars, code_points, find_words
from claimloom.operators.skew import join_lookup

_WINDOWS_PER_BATCH = 1536
_LONG_TEXT_BYTES = 1 << 14


@dataclass(frozen=True)
class ToxicitySettings:
    """Model architecture and training hyperparameters.

    Training uses a sample of at most ``max_documents`` distinct texts and ``max_bytes``, split
    evenly between the classes. ``label_noise`` is the assumed fraction of incorrect labels. It
    limits overfitting, along with weight ``decay`` on the recurrent weights and the L1 ``sparsity``
    penalty on the embeddings.
    """

    window: int = 48
    stride: int = 36
    vocabulary: int = 4096
    stems: tuple[int, ...] = (3, 4, 5, 6)
    trigram_bits: int = 13
    embedding: int = 8
    units: int = 12
    steps: int = 250
    batch: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.002
    decay: float = 0.6
    sparsity: float = 0.6
    label_noise: float = 0.02
    max_documents: int = 8000
    max_bytes: int = 24 << 20
    seed: int = 0


class _Windows(NamedTuple):
    """Encoded texts and their sliding windows; text ``i``'s windows start at ``offsets[i]``."""

    term_ids: np.ndarray
    trigram_ids: np.ndarray
    trigram_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``vocabulary`` holds the hashes of its *terms*: words and prefixes."""

    settings: ToxicitySettings
    vocabulary: np.ndarray
    parameters: gru.Parameters

    def score(self, texts: pa.Array, passage_size: int = CHUNK_BYTES) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text without words.

        Inference needs about 80 bytes per character, so long texts are split into passages.
        """
        is_long = pc.binary_length(texts).to_numpy() > passage_size
        scores = np.zeros(len(texts))
        if not is_long.all():
            scores[~is_long] = self._score_whole(texts.filter(~is_long))
        for row in np.flatnonzero(is_long):
            passages = self.passages(texts[row].as_py(), passage_size)
            scores[row] = max(
                self._score_whole(pa.array([passage]))[0] for passage in passages
            )
        return scores

    def passages(self, text: str, size: int) -> Iterator[str]:
        """Yield overlapping passages of about ``size`` characters, preserving window boundaries."""
        window = self.settings.window
        stride = self.settings.stride
        start, chunk_size = 0, size
        while start + chunk_size < len(text):
            _, words = _tokenize_words(pa.array([text[start : start + chunk_size]]))
            # The last word may be truncated. The next passage starts at this one's last window.
            last_start = (len(words.starts) - 1 - window) // stride * stride
            if last_start > 0:
                yield text[start : start + words.ends[last_start + window - 1]]
                start = start + words.starts[last_start]
                chunk_size = size
            else:
                chunk_size *= 2
        yield text[start:]

    def _score_whole(self, texts: pa.Array) -> np.ndarray:
        windows = self.cut(texts)
        logits = self.window_logits(windows, self.word_inputs(windows))
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            lengths_to_parent_indices(np.diff(windows.offsets)),
            sigmoid(logits.astype(float)),
        )
        return scores

    def cut(self, texts: pa.Array) -> _Windows:
        """Encode texts as term and trigram ids and split them into sliding windows.

        The last window of each text is aligned with the end of that text.
        """
        size = self.settings.window
        stride = self.settings.stride
        chars, words = _tokenize_words(texts)
        terms = _hash_terms(chars, words, self.settings.stems)
        term_ids = pc.index_in(terms.ravel(), pa.array(self.vocabulary)).fill_null(-1)
        term_ids = term_ids.to_numpy().reshape(terms.shape)
        word_lengths = words.ends - words.starts
        trigrams = rolling_hashes(np.insert(chars, 0, 0), 3)[
            expand_ranges(words.starts, word_lengths)
        ]
        trigrams = trigrams * np.uint32(0x9E3779B1) >> 32 - self.settings.trigram_bits

        n_words = np.diff(words.offsets)
        last_starts = np.maximum(n_words - size, 0)
        n_windows = (-(-last_starts // stride) + 1) * (n_words > 0)
        rows = lengths_to_parent_indices(n_windows)
        starts = words.offsets[rows] + np.minimum(
            stride * expand_ranges(0, n_windows), last_starts[rows]
        )
        lengths = np.minimum(n_words, size)[rows]
        return _Windows(
            term_ids,
            trigrams,
            lengths_to_offsets(word_lengths),
            starts,
            lengths,
            lengths_to_offsets(n_windows),
        )

    def word_inputs(self, windows: _Windows) -> np.ndarray:
        """Return one input vector per word, plus a trailing zero vector to pad short windows."""
        terms = self.parameters["terms"].take(windows.term_ids, axis=0)
        trigrams = self.parameters["trigrams"].take(windows.trigram_ids, axis=0)
        pooled_trigrams = np.add.reduceat(trigrams, windows.trigram_offsets[:-1])
        pooled_trigrams /= np.diff(windows.trigram_offsets).astype(np.float32)[:, None]
        inputs = np.zeros(
            (len(pooled_trigrams) + 1, 2, self.settings.embedding), np.float32
        )
        inputs[:-1, 0], inputs[:-1, 1] = terms[0], pooled_trigrams + terms[1:].sum(
            axis=0
        )
        return inputs.reshape(len(inputs), -1)

    def window_words(
        self, windows: _Windows, indices: slice | np.ndarray
    ) -> np.ndarray:
        """Return word indices for the selected windows, shaped (steps, windows), padded with -1."""
        steps = np.arange(self.settings.window)[:, None]
        return np.where(
            steps < windows.lengths[indices], windows.starts[indices] + steps, -1
        )

    def window_logits(self, windows: _Windows, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass in batches and return one logit per window."""
        logits = np.empty(len(windows.starts), np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            words = self.window_words(windows, batch)
            logits[batch] = gru.forward(
                self.parameters, inputs.take(words, axis=0), words >= 0
            )[0]
        return logits


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Null ids and labels are ignored. Conflicting labels for a document or its duplicates are
    resolved by majority vote. Unless both classes are present, every text with words gets a
    constant score: the only observed label, or 0 if there are no labels.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("toxic").cast("int")).alias("label"))
        .dropna()
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    labelled = join_lookup(
        texts.select("doc_id", *text_metadata_columns()), mean_labels, "doc_id"
    )
    return fit(
        draw_stratified_sample(
            texts, labelled, settings.max_documents, settings.max_bytes
        ),
        settings,
    )


def toxicity(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return a column of toxicity scores from 0 to 1. Nulls and texts without words score 0."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: [broadcast_model.value.score(texts)], "score double"
    )
    return score_udf(sanitize_text(text_col))["score"]


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below ``threshold``. Requires no shuffle."""
    return docs.filter(toxicity(model) < threshold)


def fit(
    sample: TrainingSample, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on a sample using Adam and class-balanced mini-batches."""
    rng = np.random.default_rng(settings.seed)
    model = _init_model(sample, settings, rng)
    rows_by_class = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    if not all(map(len, rows_by_class)):
        model.parameters["bias"][:] = np.inf if len(rows_by_class[1]) else -np.inf
        return model
    network_optimizer = Adam(model.parameters)
    embedding_optimizer = Adam(model.parameters)
    for step in range(settings.steps):
        rows, weights = _sample_batch(sample, rows_by_class, settings.batch // 2, rng)
        gradients = _compute_gradients(
            model, sample.texts.take(rows), sample.labels[rows], weights
        )
        embedding_gradients = {
            name: gradients.pop(name) for name in ("terms", "trigrams")
        }
        lr_scale = min(1, 2 * (1 - step / settings.steps))
        network_optimizer.step(gradients, settings.rate * lr_scale)
        embedding_optimizer.step(
            embedding_gradients, settings.embedding_rate * lr_scale
        )
        for name in ("input", "state"):
            model.parameters[name] *= 1 - settings.decay * settings.rate * lr_scale
        l1_threshold = settings.sparsity * settings.embedding_rate * lr_scale
        for name in embedding_gradients:
            model.parameters[name] -= model.parameters[name].clip(
                -l1_threshold, l1_threshold
            )
    return model


def _sample_batch(
    sample: TrainingSample,
    rows_by_class: list[np.ndarray],
    n_per_class: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a batch and return its distinct rows with weights that restore class proportions.

    Only one window per text contributes to the gradient, so very long texts are sampled less often.
    """
    sampling_weights = 1 / np.maximum(
        pc.binary_length(sample.texts).to_numpy(), _LONG_TEXT_BYTES
    )
    weights = np.zeros(len(sampling_weights))
    for rows in rows_by_class:
        sampled_rows = rng.choice(
            rows, n_per_class, p=sampling_weights[rows] / sampling_weights[rows].sum()
        )
        np.add.at(weights, sampled_rows, sample.weights[rows].sum() / n_per_class)
    return np.flatnonzero(weights), weights[weights > 0]


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, WordSpans]:
    """Return lower-case code points (zero between words and after each text) and word spans."""
    chars, offsets = code_points(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    char_classes, lower = classify_chars(chars)
    return lower * (char_classes > 0), find_words(lower, char_classes, offsets)


def _hash_terms(
    chars: np.ndarray, words: WordSpans, prefix_lengths: tuple[int, ...]
) -> np.ndarray:
    """Return one column per word, with the word's hash in row 0 and its prefix hashes below."""
    sizes = np.array(prefix_lengths, int)[:, None]
    prefix_hashes = span_hashes(
        chars, words.starts, np.minimum(words.starts + sizes, words.ends)
    )
    return np.vstack((words.hashes, prefix_hashes + sizes.astype(np.uint64)))


def _compute_gradients(
    model: ToxicityModel, texts: pa.Array, labels: np.ndarray, weights: np.ndarray
) -> gru.Parameters:
    """Compute gradients of the weighted log loss on each text's highest-scoring window."""
    windows = model.cut(texts)
    noise = model.settings.label_noise
    dim = model.settings.embedding
    inputs = model.word_inputs(windows)
    n_windows = np.diff(windows.offsets)
    ranked = np.lexsort(
        (model.window_logits(windows, inputs), lengths_to_parent_indices(n_windows))
    )
    words = model.window_words(windows, ranked[windows.offsets[1:][n_windows > 0] - 1])
    logits, backward = gru.forward(
        model.parameters, inputs[words], words >= 0, learning=True
    )

    probs = sigmoid(logits.astype(float))
    noisy_probs = np.clip(noise + (1 - 2 * noise) * probs, 1e-9, 1 - 1e-9)
    grad_noisy_probs = (noisy_probs - labels[n_windows > 0]) / (
        noisy_probs * (1 - noisy_probs)
    )
    grad_logits = (
        weights[n_windows > 0]
        * grad_noisy_probs
        * (1 - 2 * noise)
        * probs
        * (1 - probs)
    )
    gradients, grad_inputs = backward(grad_logits.astype(np.float32))

    words, grad_inputs = words[words >= 0], grad_inputs[words >= 0]
    word_lengths = np.diff(windows.trigram_offsets)[words]
    trigram_ids = windows.trigram_ids[
        expand_ranges(windows.trigram_offsets[words], word_lengths)
    ]
    grad_trigrams = np.repeat(
        grad_inputs[:, dim:] / word_lengths[:, None], word_lengths, axis=0
    )
    gradients |= {
        name: np.zeros_like(model.parameters[name]) for name in ("terms", "trigrams")
    }
    np.add.at(gradients["trigrams"], trigram_ids, grad_trigrams.astype(np.float32))
    for row, term_ids in enumerate(windows.term_ids[:, words]):
        np.add.at(
            gradients["terms"],
            term_ids,
            grad_inputs[:, dim:] if row else grad_inputs[:, :dim],
        )
    return gradients


def _init_model(
    sample: TrainingSample, settings: ToxicitySettings, rng: np.random.Generator
) -> ToxicityModel:
    """Initialize a model, selecting its vocabulary by toxicity log ratio, then document frequency.

    The first dimension of each term embedding is initialized from the term's log ratio. This makes
    a few hundred labels sufficient without pre-trained vectors. Out-of-vocabulary terms share the
    last row.
    """
    unique_rows = _deduplicate_by_minhash(sample.texts)
    clean, toxic = (
        sample.texts.take(unique_rows[sample.labels[unique_rows] == label])
        for label in (0, 1)
    )
    hashes, (clean_counts, toxic_counts) = _document_frequencies(
        [clean, toxic], settings.stems
    )
    log_ratios = _significant_log_ratios(
        clean_counts, len(clean), toxic_counts, len(toxic)
    )
    vocab_indices = np.lexsort((-(clean_counts + toxic_counts), -log_ratios))[
        : settings.vocabulary
    ]
    parameters = gru.init_parameters(2 * settings.embedding, settings.units, rng)
    for name, n_rows in (
        ("terms", len(vocab_indices) + 1),
        ("trigrams", 1 << settings.trigram_bits),
    ):
        parameters[name] = rng.normal(0, 0.02, (n_rows, settings.embedding)).astype(
            np.float32
        )
    parameters["terms"][:-1, 0] += log_ratios[vocab_indices] / 2
    return ToxicityModel(settings, hashes[vocab_indices], parameters)


def _tokenize_in_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, WordSpans]]:
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield _tokenize_words(texts[chunk])


def _deduplicate_by_minhash(texts: pa.Array) -> np.ndarray:
    """Return one index per word-bigram MinHash, so near-duplicates do not inflate term counts."""
    minhashes = [np.zeros(0, np.uint64)]
    for _, words in _tokenize_in_chunks(texts):
        minhashes.append(
            np.full(len(words.offsets) - 1, np.iinfo(np.uint64).max, np.uint64)
        )
        rows = lengths_to_parent_indices(np.diff(words.offsets))
        np.minimum.at(minhashes[-1], rows, rolling_hashes(words.hashes, 2))
    return np.unique(np.concatenate(minhashes), return_index=True)[1]


def _document_frequencies(
    texts_by_class: list[pa.Array], prefix_lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct term hashes and their document frequencies in each class."""
    counts_by_class = []
    for texts in texts_by_class:
        terms_per_text = [np.zeros(0, np.uint64)]
        for chars, words in _tokenize_in_chunks(texts):
            for terms in np.split(
                _hash_terms(chars, words, prefix_lengths), words.offsets[1:-1], axis=1
            ):
                sorted_terms = np.sort(terms, axis=None)
                terms_per_text.append(sorted_terms[run_bounds(sorted_terms)[:-1]])
        counts_by_class.append(
            np.unique(np.concatenate(terms_per_text), return_counts=True)
        )
    hashes = np.sort(np.concatenate([terms for terms, _ in counts_by_class]))
    hashes = hashes[run_bounds(hashes)[:-1]]
    frequencies = np.zeros((len(texts_by_class), len(hashes)), np.int32)
    for row, (terms, counts) in zip(frequencies, counts_by_class):
        row[np.searchsorted(hashes, terms)] = counts
    return hashes, frequencies


def _significant_log_ratios(
    clean_counts: np.ndarray, n_clean: int, toxic_counts: np.ndarray, n_toxic: int
) -> np.ndarray:
    """Return each term's toxic-to-clean log frequency ratio, or 0 if negative or not significant.

    To correct for multiple testing, the likelihood-ratio statistic must exceed the maximum expected
    by chance across this many terms.
    """

    def log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
        p = np.clip(successes / max(trials, 1), 1e-12, 1 - 1e-12)
        return successes * np.log(p) + (trials - successes) * np.log1p(-p)

    per_class_loglik = log_likelihood(clean_counts, n_clean) + log_likelihood(
        toxic_counts, n_toxic
    )
    statistic = per_class_loglik - log_likelihood(
        clean_counts + toxic_counts, n_clean + n_toxic
    )
    log_ratios = np.log(
        (toxic_counts + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean_counts + 0.5)
    )
    return np.maximum(log_ratios, 0) * (statistic > np.log(len(statistic) + 1))
