"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and bigrams" (2012). Character n-grams need no vocabulary, and
generalize to inflections and compounds of words seen in training.

Text is lowercased, and ASCII punctuation and whitespace are replaced with spaces. N-grams are extracted from each
space-padded word and hashed into a fixed number of buckets, which bounds the model size. Each bucket is a
feature with the value::

    log-count ratio * log2(1 + occurrences) / sqrt(1 + characters / TYPICAL_LENGTH)

N-grams in the training examples are counted once and stored as compressed sparse blocks, at under two bytes per
entry. Each optimizer step makes one pass over these blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.metrics import total
from ratecast.llm.batches import (
    chunked_udf,
    chunks,
    serialize_arrays,
    deserialize_arrays,
)
from ratecast.llm.columns import bounded_sample, text_or_empty
from ratecast.llm.lbfgs import minimize
from ratecast.scratch import materialize, persist_with_metrics

MIN_NGRAM_LENGTH = 3
MAX_NGRAM_LENGTH = 6
BUCKET_BITS = 21
N_BUCKETS = 1 << BUCKET_BITS
TYPICAL_LENGTH = 2000
CHUNK_BYTES = 1 << 18
BLOCK_BYTES = 1 << 20

MAX_EXAMPLES = 200_000
# Pseudocount per n-gram, split proportionally between the classes. Shrinks the ratios of rare n-grams toward 0.
SMOOTHING = 20.0
TOLERANCE = 1e-4
THRESHOLD = 0.5
EXAMPLES_PER_TASK = 500
# Each task returns at most one value per bucket and class, so this bounds the data collected to the driver per pass.
MAX_TASKS = 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bucket log-count ratios and weights. Both are 0 for buckets not seen in training."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text is scored on the intercept alone."""
        scaled_weights = self.ratios * self.weights
        intercept = self.intercept

        def toxicity(texts: pa.Array) -> pa.Array:
            n_entries, entry_buckets, occurrences = count_ngrams(texts)
            sums = _sum_per_text(
                scaled_weights.take(entry_buckets) * _sublinear_tf(occurrences),
                n_entries,
            )
            return pa.array(_sigmoid(sums / _length_norm(texts) + intercept))

        return chunked_udf(toxicity, "double", CHUNK_BYTES)(
            F.make_valid_utf8(F.coalesce(text, F.lit("")))
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 1.0,
    tolerance: float = TOLERANCE,
) -> ToxicityModel:
    """Train on the documents that have a label in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Labels are deterministically sampled down to ``max_examples``, which also bounds the broadcast size.
    ``penalty`` is the L2 regularization strength: the objective is the total log loss plus ``penalty / 2`` times
    the sum of squared weights. Training stops once a few steps reduce it by less than ``tolerance`` per example.

    Labels with a null in either column are ignored, and conflicting labels resolve to toxic. Texts are never
    truncated, null text is treated as empty, duplicate documents each count, and extra columns are ignored. If
    either class has no examples, the model always predicts the smoothed toxic rate (0.25 with no examples at all).
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    deduplicated_labels = materialize(
        labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    )
    sampled_labels = F.broadcast(
        bounded_sample(deduplicated_labels, max_examples, "toxicity", "doc_id")
    )
    labelled = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = labelled.select("toxic", F.make_valid_utf8("text").alias("text"))
    blocks = examples.mapInArrow(
        _to_blocks, "n_toxic bigint, n_clean bigint, block binary"
    )
    blocks, class_counts = persist_with_metrics(
        materialize, blocks, n_toxic=total("n_toxic"), n_clean=total("n_clean")
    )
    n_toxic = class_counts["n_toxic"]
    n_clean = class_counts["n_clean"]
    n_examples = sum(class_counts.values())
    (ratios, weights), prior_log_odds = np.zeros((2, N_BUCKETS), np.float32), math.log(
        (n_toxic + 0.5) / (n_clean + 1.5)
    )
    if not n_toxic or not n_clean:
        return ToxicityModel(ratios, weights, prior_log_odds)

    blocks = blocks.select("block").coalesce(
        min(math.ceil(n_examples / EXAMPLES_PER_TASK), MAX_TASKS)
    )
    toxic_counts, clean_counts = _count_document_frequencies(blocks)
    ratios[:] = np.log(
        (toxic_counts / n_toxic + SMOOTHING / n_examples)
        / (clean_counts / n_clean + SMOOTHING / n_examples)
    )
    active_buckets = np.flatnonzero(ratios).astype(np.int32)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, intercept = params[:-1], params[-1]
        loss, loss_gradient = _log_loss(
            blocks, active_buckets, coefs * ratios[active_buckets], intercept
        )
        gradient = np.append(
            loss_gradient[:-1] * ratios[active_buckets] + penalty * coefs,
            loss_gradient[-1],
        )
        return (
            loss + penalty / 2 * (coefs @ coefs)
        ) / n_examples, gradient / n_examples

    fitted_params = minimize(
        objective, np.append(weights[active_buckets], prior_log_odds), tolerance
    )
    weights[active_buckets] = fitted_params[:-1]
    return ToxicityModel(ratios, weights, float(fitted_params[-1]))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is strictly below ``threshold``. All columns are preserved."""
    return documents.filter(model.score(text_or_empty()) < threshold)


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams inside a task.

    Returns the number of non-empty buckets per text, then the bucket ids and their counts, both ordered by text.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_word_char = (
        (codepoints >= 0x80)
        | (codepoints - ord("a") < 26)
        | (codepoints - ord("0") < 10)
    )
    codepoints = np.where(is_word_char, codepoints, ord(" ")).astype(np.uint64)
    key_bounds = (
        np.arange(len(texts) + 1, dtype=np.min_scalar_type(len(texts) * N_BUCKETS))
        << BUCKET_BITS
    )
    row_prefixes = np.repeat(key_bounds[:-1], list(map(len, padded)))
    keys = []
    hashes = codepoints * _MULTIPLIER
    within_word = np.ones(len(codepoints), bool)
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = hashes[:-1]
        within_word = within_word[:-1] & (
            is_word_char[length - 2 : -1] if length > 2 else True
        )
        hashes += codepoints[length - 1 :]
        hashes *= _MULTIPLIER
        if length >= MIN_NGRAM_LENGTH:
            keys.append(
                (
                    row_prefixes[: len(hashes)]
                    | (hashes >> 64 - BUCKET_BITS).astype(row_prefixes.dtype)
                ).compress(within_word)
            )
    keys, occurrences = np.unique(np.concatenate(keys), return_counts=True)
    return (
        np.diff(np.searchsorted(keys, key_bounds)),
        (keys & N_BUCKETS - 1).astype(np.intp),
        occurrences,
    )


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize n-gram counts as sparse blocks: ``buckets`` lists the distinct ids, and ``places`` indexes into it.

    Both are delta-encoded, since small values compress well. The unsigned ``places`` deltas wrap around between texts.
    """
    bucket_to_index = np.empty(N_BUCKETS, np.uint32)
    for batch in chunks(batches, "text", BLOCK_BYTES):
        n_entries, entry_buckets, occurrences = count_ngrams(batch["text"])
        is_present = np.zeros(N_BUCKETS, bool)
        is_present[entry_buckets] = True
        buckets = np.flatnonzero(is_present)
        bucket_to_index[buckets] = np.arange(len(buckets))
        block = serialize_arrays(
            toxic=batch["toxic"].cast(pa.int8()),
            damping=_length_norm(batch["text"]),
            n_entries=n_entries,
            buckets=np.diff(buckets, prepend=0).astype(np.int32),
            places=np.diff(
                bucket_to_index.take(entry_buckets), prepend=np.uint32(0)
            ).astype(np.min_scalar_type(len(buckets))),
            occurrences=occurrences.astype(
                np.min_scalar_type(occurrences.max(initial=0))
            ),
        )
        n_toxic = batch["toxic"].true_count
        yield pa.record_batch(
            {"n_toxic": [n_toxic], "n_clean": [len(batch) - n_toxic], "block": [block]}
        )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
    for block in (
        deserialize_arrays(serialized.as_buffer())
        for batch in batches
        for serialized in batch["block"]
    ):
        block.buckets = np.cumsum(block.buckets)
        block.places = np.cumsum(block.places, dtype=block.places.dtype).astype(np.intp)
        yield block


def _count_document_frequencies(blocks: DataFrame) -> np.ndarray:
    """Return each bucket's document frequency among the toxic examples and among the clean examples."""

    def count_partition(partition_blocks: Iterator[SimpleNamespace]) -> np.ndarray:
        counts = np.zeros((N_BUCKETS, 2), np.int32)
        for block in partition_blocks:
            flat_indices = 2 * block.places + np.repeat(
                1 - block.toxic, block.n_entries
            )
            counts[block.buckets] += np.bincount(
                flat_indices, minlength=2 * len(block.buckets)
            ).reshape(-1, 2)
        return counts.ravel()

    return _sum_over_blocks(blocks, count_partition).reshape(-1, 2).T


def _log_loss(
    blocks: DataFrame,
    active_buckets: np.ndarray,
    scaled_weights: np.ndarray,
    intercept: float,
) -> tuple[float, np.ndarray]:
    """Return the total log loss and its gradient with respect to ``scaled_weights``, followed by the intercept."""
    broadcast_weights = blocks.sparkSession.sparkContext.broadcast(
        (active_buckets, scaled_weights.astype(np.float32))
    )

    def compute_gradient_and_loss(
        partition_blocks: Iterator[SimpleNamespace],
    ) -> np.ndarray:
        (buckets, values), weights = broadcast_weights.value, np.zeros(
            N_BUCKETS, np.float32
        )
        weights[buckets], gradient, totals = values, np.zeros(N_BUCKETS), np.zeros(2)
        for block in partition_blocks:
            features = _sublinear_tf(block.occurrences)
            sums = _sum_per_text(
                weights.take(block.buckets).take(block.places) * features,
                block.n_entries,
            )
            margins = sums / block.damping + intercept
            errors = _sigmoid(margins) - block.toxic
            features *= np.repeat(
                (errors / block.damping).astype(np.float32), block.n_entries
            )
            gradient[block.buckets] += np.bincount(block.places, features)
            totals += (
                errors.sum(),
                (np.logaddexp(0, margins) - block.toxic * margins).sum(),
            )
        return np.append(gradient[buckets], totals)

    sums = _sum_over_blocks(blocks, compute_gradient_and_loss)
    broadcast_weights.destroy()
    return sums[-1], sums[:-1]


def _sum_over_blocks(
    blocks: DataFrame, aggregate_fn: Callable[[Iterator[SimpleNamespace]], np.ndarray]
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"part": [serialize_arrays(sums=aggregate_fn(_read_blocks(batches)))]}
        )

    return sum(
        deserialize_arrays(part.as_buffer()).sums
        for part in blocks.mapInArrow(compute_partial_sums, "part binary").toArrow()[
            "part"
        ]
    )


def _sum_per_text(values: np.ndarray, n_entries: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(n_entries))
    has_entries = n_entries > 0
    sums[has_entries] = np.add.reduceat(
        values, (np.cumsum(n_entries) - n_entries)[has_entries]
    )
    return sums


def _sublinear_tf(occurrences: np.ndarray) -> np.ndarray:
    return np.log2(np.add(occurrences, 1, dtype=np.float32))


def _length_norm(texts: pa.Array) -> np.ndarray:
    return np.sqrt(1 + pc.utf8_length(texts).to_numpy() / TYPICAL_LENGTH)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
