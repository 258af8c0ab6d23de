"""Score texts with a unigram language model and add-one (Laplace) smoothing.

A token seen ``c`` times in ``N`` training tokens with vocabulary size ``V`` has probability ``(c + 1) / (N + V + 1)``.
The counts are exact, and come from :mod:`ratecast.llm.word_lists`.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecast.llm.batches import lengths_to_offsets

PARTIAL_SCORE_FIELDS = "n_tokens bigint, n_known bigint, log_counts double"


def compute_partial_scores(
    token_ids: pa.ListArray, log_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's token count, known-token count (``c > 0``) and sum of log10(c + 1) inside a task.

    ``token_ids`` holds each text as a list of indices into ``log_counts``, which stores log10(c + 1) per token.
    """
    n_tokens = token_ids.value_lengths().to_numpy().astype(np.int64)
    token_log_counts = log_counts.take(token_ids.flatten().to_numpy())
    offsets = lengths_to_offsets(n_tokens)
    n_unknown = np.diff(np.searchsorted(np.flatnonzero(token_log_counts == 0), offsets))
    return {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_unknown,
        "log_counts": np.add.reduceat(token_log_counts, offsets[:-1]),
    }


def finalize_scores(n_train_tokens: int, vocab_size: int) -> list[Column]:
    """Build the final per-text score columns from the output of :func:`compute_partial_scores`.

    Columns: ``n_tokens``, ``n_known``, ``train_tokens`` (``N``) and ``base_score``, the sum of the tokens' log10
    probabilities.
    """
    score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        n_train_tokens + vocab_size + 1
    )
    train_tokens = F.lit(n_train_tokens).cast("bigint")
    return [
        F.col("n_tokens"),
        F.col("n_known"),
        train_tokens.alias("train_tokens"),
        score.alias("base_score"),
    ]
