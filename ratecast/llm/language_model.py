"""Train a small attention model (:mod:`ratecast.llm.attention`) on a corpus and score its texts by log probability.

Training is one epoch of local SGD (Stich, 2019), split into synchronous *rounds* that grow by 50% each time. In a round,
several workers (*lanes*) start from the same weights and optimizer state, each trains on its own documents in a task,
and Spark averages their updates. A document's hash (``ticket``) determines its round, lane and sort order, and the corpus
size determines the number of rounds and lanes. The model is therefore independent of the cluster and the partitioning.

Both the number of lanes and the tokens per lane grow with the square root of the round size. The broadcast state has a
fixed size, and each lane emits only the blocks of it that changed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.randomness import (
    DEFAULT_SEED,
    MAX_HASH,
    hash_bucket,
    seeded_hash,
)
from ratecast.llm import unigrams, word_lists
from ratecast.llm.attention import Optimizer, AttentionNetwork
from ratecast.llm.batches import (
    chunked_udf,
    chunks,
    serialize_arrays,
    deserialize_arrays,
)
from ratecast.llm.columns import document_key, text_or_empty
from ratecast.llm.subwords import SubwordTokenizer, concat_token_binaries
from ratecast.operators.matrix import sum_elementwise, to_matrix, to_vectors
from ratecast.scratch import materialize, persist_with_metrics
from ratecast.session import eager_shuffle_cleanup

FIRST_ROUND_WORDS = 60_000
ROUND_GROWTH = 1.5
# A round with n times this many tokens uses ceil(sqrt(n)) lanes.
SINGLE_LANE_TOKENS = 150_000
# Small initial batches make far better use of a small corpus. The total batch size across lanes grows with tokens seen.
FIRST_STEP_TOKENS = 128
MAX_STEP_TOKENS = 8192
STEP_SHARE = 1 / 300
# The learning rate decays linearly over the corpus.
FIRST_RATE, LAST_RATE = 0.012, 0.002
# Usage statistics decay with this power of the tokens seen. The token count is offset to weight the initial estimate.
FORGETTING, HEAD_START_TOKENS = 16, 320_000

# Values of the ``folder`` partition column for the held-out texts and for each task's totals row.
_HELD_OUT, _TOTALS = -1, -2
_ROUNDS_PER_FOLDER = 3
_VALUES_PER_ROW = 32
# Lower bound for decayed usage, well above the subnormal range where floating-point arithmetic is slow.
_LEAST_USAGE = 1e-20


@dataclass(frozen=True)
class LanguageModel:
    """A network and its ``state`` after training on ``n_learned`` subword tokens."""

    network: AttentionNetwork
    state: np.ndarray
    subwords: SubwordTokenizer
    n_learned: int = 0

    def log10_probability(self, ids: Column) -> Column:
        """Return the log10 probability of a text encoded by :meth:`SubwordTokenizer.encode`, including its end token."""

        def log10_probability(packed_ids: pa.Array) -> pa.Array:
            tokens, offsets = self.subwords.unpack(packed_ids)
            log_probs = self.network.log_probabilities(self.state, tokens, offsets)
            return pa.array(
                np.add.reduceat(log_probs.astype(float), offsets[:-1]) / math.log(10)
            )

        return chunked_udf(log10_probability, "double")(ids)


def train_and_score(
    documents: DataFrame,
    subwords: SubwordTokenizer,
    held_out: Column,
    network: AttentionNetwork | None = None,
    seed: int = DEFAULT_SEED,
    max_broadcast_words: int = word_lists.MAX_BROADCAST_WORDS,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``held_out`` is not true, and return the model and the scores for all rows.

    The output columns are ``doc_id``, ``held_out``, the unigram baseline columns (:mod:`ratecast.llm.unigrams`),
    ``score`` (the model's log10 probability) and ``n_subwords`` (including the end token). Pass ``network`` to
    override the default architecture; it must cover the full vocabulary of ``subwords``.

    A null or empty text consists of just the end token, and texts are never truncated. Duplicate rows are each trained
    on, in the same lane, and each scored. With no training rows the model keeps its near-uniform random initialization.
    An empty input produces no scores, and extra columns are used only to evaluate ``held_out``.
    """
    columns = (
        F.col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    words = word_lists.build_word_lists(
        documents.select(
            *columns, seeded_hash("round", seed, document_key()).alias("ticket")
        )
    )
    corpus = _materialize_corpus(words, subwords, max_broadcast_words)
    model = _train(corpus, subwords, network or AttentionNetwork(subwords.size), seed)

    baseline = unigrams.finalize_scores(words.n_train, corpus.n_kinds)
    score = model.log10_probability(F.col("ids")).alias("score")
    return model, corpus.texts.select(
        "doc_id", "held_out", *baseline, score, F.col("n_ids").alias("n_subwords")
    )


@dataclass(frozen=True)
class _EncodedCorpus:
    """The materialized ``texts`` and training set statistics: token counts, distinct word count and tokens per round."""

    texts: DataFrame
    id_counts: np.ndarray
    n_kinds: int
    sizes: list[int]


def _assign_round(last_round: int) -> Column:
    """Map ascending ``ticket`` hashes to rounds, so that the cumulative size grows by ``ROUND_GROWTH`` each round."""
    offset_from_last = F.ceil(F.log(ROUND_GROWTH, (F.col("ticket") + 1.0) / MAX_HASH))
    return F.greatest(last_round + offset_from_last, F.lit(0)).cast("int")


def _materialize_corpus(
    words: word_lists.WordLists, subwords: SubwordTokenizer, max_broadcast_words: int
) -> _EncodedCorpus:
    """Materialize each text's subword ``ids`` and partial baseline scores, computing corpus totals in the same pass."""
    text_fields = f"doc_id bigint, held_out boolean, ticket bigint, ids binary, {unigrams.PARTIAL_SCORE_FIELDS}"
    schema = f"{text_fields}, n_kinds bigint, id_counts binary"
    encoded = words.map_chunks(
        partial(_encode_texts, subwords), schema, subwords.of_words, max_broadcast_words
    )
    last_round = math.floor(
        math.log(max(words.n_train / FIRST_ROUND_WORDS, 1), ROUND_GROWTH)
    )
    round_index = F.when(F.col("held_out"), _HELD_OUT).otherwise(
        _assign_round(last_round)
    )
    derived_columns = {
        "round": round_index,
        "n_ids": F.floor(F.octet_length("ids") / np.dtype(subwords.id_type).itemsize),
        "folder": F.when(F.isnull("ids"), _TOTALS).otherwise(
            F.floor(round_index / _ROUNDS_PER_FOLDER)
        ),
    }
    round_sizes = {
        f"round_{n}": F.sum(F.when(F.col("round") == n, F.col("n_ids")))
        for n in range(last_round + 1)
    }
    with eager_shuffle_cleanup(encoded.sparkSession):
        persist = partial(materialize, partition_by="folder")
        stored, metrics = persist_with_metrics(
            persist,
            encoded.withColumns(derived_columns),
            n_kinds=F.sum("n_kinds"),
            **round_sizes,
        )

    is_totals = F.col("folder") == _TOTALS
    id_counts = _sum_over_partitions(
        stored.filter(is_totals),
        "id_counts",
        partial(_sum_counts, subwords.size),
        subwords.size,
    )
    return _EncodedCorpus(
        stored.filter(~is_totals),
        id_counts,
        metrics["n_kinds"] or 0,
        [metrics[name] or 0 for name in round_sizes],
    )


def _encode_texts(
    subwords: SubwordTokenizer, answered: Iterator[word_lists.TokenizedChunk]
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one row per encoded text, followed by a single totals row."""
    id_counts = np.zeros(subwords.size, np.int64)
    n_distinct_words = 0
    batch = None
    for chunk in answered:
        log_counts = np.log10(chunk.counts + 1)
        n_distinct_words = n_distinct_words + chunk.n_kinds
        for texts in chunk.texts:
            ids = concat_token_binaries(texts["numbers"], chunk.spellings)
            nulls = partial(pa.nulls, len(texts))
            train_tokens, _ = subwords.unpack(ids.filter(pc.invert(texts["held_out"])))
            id_counts += np.bincount(train_tokens, minlength=subwords.size)
            columns = {
                name: texts[name] for name in ("doc_id", "held_out", "ticket")
            } | {"ids": ids}
            columns |= unigrams.compute_partial_scores(texts["numbers"], log_counts)
            batch = pa.record_batch(
                columns
                | {"n_kinds": nulls(pa.int64()), "id_counts": nulls(pa.binary())}
            )
            yield batch
    if batch is not None:
        yield pa.RecordBatch.from_pylist(
            [{"n_kinds": n_distinct_words, "id_counts": serialize_arrays(n=id_counts)}],
            batch.schema,
        )


def _train(
    corpus: _EncodedCorpus,
    subwords: SubwordTokenizer,
    network: AttentionNetwork,
    seed: int,
) -> LanguageModel:
    model = LanguageModel(
        network, network.first_state(corpus.id_counts + 1, seed), subwords
    )
    for round_index, n_tokens in enumerate(corpus.sizes):
        if n_tokens:
            rows = corpus.texts.filter(
                (F.col("folder") == round_index // _ROUNDS_PER_FOLDER)
                & (F.col("round") == round_index)
            )
            model = _TrainingRound(
                model.n_learned, n_tokens, sum(corpus.sizes), seed
            ).run(model, rows)
    return model


@dataclass(frozen=True)
class _TrainingRound:
    """One training round over ``n_tokens`` of the ``n_in_all`` total tokens, with ``n_before`` already processed."""

    n_before: int
    n_tokens: int
    n_in_all: int
    seed: int

    @property
    def n_lanes(self) -> int:
        return math.ceil(math.sqrt(self.n_tokens / SINGLE_LANE_TOKENS))

    def run(self, model: LanguageModel, rows: DataFrame) -> LanguageModel:
        network = model.network
        subwords = model.subwords
        state = model.state.copy()
        usage = network.parts(state).usage
        np.maximum(usage * self._usage_until(self.n_before), _LEAST_USAGE, out=usage)
        broadcast_state = rows.sparkSession.sparkContext.broadcast(state)

        def compute_weighted_delta(packed_ids: Iterator[pa.Array]) -> np.ndarray:
            delta = np.append(broadcast_state.value, np.float32(1))
            n_tokens = self._learn(
                network, delta[:-1], map(subwords.unpack, packed_ids)
            )
            delta[:-1] -= broadcast_state.value
            delta *= n_tokens
            return delta

        partitioned = rows.repartitionById(
            self.n_lanes, hash_bucket("lane", self.seed, self.n_lanes, "ticket")
        )
        sums = _sum_over_partitions(
            partitioned.sortWithinPartitions("ticket"),
            "ids",
            compute_weighted_delta,
            len(state) + 1,
        )
        broadcast_state.destroy()
        averaged_state = (state + sums[:-1] / sums[-1]).astype(np.float32)
        return replace(
            model, state=averaged_state, n_learned=self.n_before + self.n_tokens
        )

    def _learn(
        self,
        network: AttentionNetwork,
        state: np.ndarray,
        texts: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> int:
        """Train one lane in place and return its token count. Each token advances the schedules by ``n_lanes`` tokens."""
        rng = np.random.default_rng(self.seed)
        optimizer = Optimizer(network, state)
        n_processed = 0
        for tokens, offsets in texts:
            windows, token_mask = network.windows(
                tokens, offsets, network.window, start=network.n_ids - 1
            )
            pending = rng.permutation(len(windows))
            while len(pending):
                tokens_seen = self.n_before + min(
                    n_processed * self.n_lanes, self.n_tokens
                )
                batch_tokens = min(
                    FIRST_STEP_TOKENS + STEP_SHARE * tokens_seen / self.n_lanes,
                    MAX_STEP_TOKENS,
                )
                n_windows = math.ceil(batch_tokens / network.window)
                batch_indices = pending[:n_windows]
                pending = pending[n_windows:]
                learning_rate = (
                    FIRST_RATE + (LAST_RATE - FIRST_RATE) * tokens_seen / self.n_in_all
                )
                usage_weight = (
                    self.n_lanes
                    * FORGETTING
                    * self._usage_until(tokens_seen)
                    / (HEAD_START_TOKENS + tokens_seen)
                )
                batch_mask = token_mask.take(batch_indices, axis=0)
                optimizer.step(
                    windows.take(batch_indices, axis=0),
                    batch_mask,
                    learning_rate,
                    usage_weight,
                )
                n_processed += int(np.count_nonzero(batch_mask))
        return n_processed

    def _usage_until(self, age: int) -> float:
        """Return the fraction of the end-of-round usage contributed by the first ``age`` tokens."""
        return (
            (HEAD_START_TOKENS + age)
            / (HEAD_START_TOKENS + self.n_before + self.n_tokens)
        ) ** FORGETTING


def _sum_over_partitions(
    rows: DataFrame,
    column: str,
    reduce_fn: Callable[[Iterator[pa.Array]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Reduce each partition's binary column to a vector and sum the vectors, shuffling only their non-zero blocks."""

    def emit_nonzero_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = reduce_fn(batch[column] for batch in chunks(batches, column))
        matrix = np.pad(vector, (0, -size % _VALUES_PER_ROW)).reshape(
            -1, _VALUES_PER_ROW
        )
        block_indices = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            {
                "place": block_indices,
                "part": to_vectors(matrix[block_indices].astype(float)),
            }
        )

    blocks = rows.select(column).mapInArrow(
        emit_nonzero_blocks, "place bigint, part array<double>"
    )
    sums = (
        blocks.groupBy("place")
        .agg(
            sum_elementwise([f"part[{i}]" for i in range(_VALUES_PER_ROW)]).alias(
                "part"
            )
        )
        .toArrow()
    )
    total = np.zeros((math.ceil(size / _VALUES_PER_ROW), _VALUES_PER_ROW))
    if len(sums):
        total[sums["place"].to_numpy()] = to_matrix(sums["part"].combine_chunks())
    return total.ravel()[:size]


def _sum_counts(size: int, frozen: Iterator[pa.Array]) -> np.ndarray:
    return sum(
        (
            deserialize_arrays(counts.as_buffer()).n
            for batch in frozen
            for counts in batch
        ),
        np.zeros(size),
    )
