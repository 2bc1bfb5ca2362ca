"""Text scoring with a hierarchical Pitman-Yor bigram model trained on a full corpus.

Unigrams and bigrams are never pruned. The model is persisted as a table of bounded-size shards,
keyed by the predicted word, and is never collected or broadcast. Frequent words are salted by
context across several shards. A text's tokens are the 64-bit hashes of its ASCII-lowercased words,
followed by one end-of-text token.

Shards run Gibbs sweeps in parallel and synchronize restaurant totals between rounds, as in
approximate distributed Gibbs sampling (Newman et al. 2009). Each round is checkpointed to the
shared directory as a bucketed table, so totals and tokens are shuffled but the shards are not.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallydiff.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    concat_ranges,
    sum_by_run,
    mix64,
)
from tallydiff.llm.parcels import (
    SHARD_PAYLOAD_SCHEMA,
    partition_by_shard,
    pack_arrays,
    unpack,
    unpack_and_concat,
)
from tallydiff.llm.restaurants import (
    ShardPredictions,
    Scorer,
    Seating,
    SeatingTotals,
    initialize_seating,
    truncate_context_hash,
    aggregate_pair_counts,
)
from tallydiff.llm.seating import PitmanYorPrior
from tallydiff.llm.text_block import iter_text_blocks, text_slices
from tallydiff.plans.buckets import Buckets
from tallydiff.plans.sizing import shuffle_partitions
from tallydiff.plans.workspace import IterationCheckpointer

# End-of-text token, also used as the context of a text's first word.
_BOUNDARY_TOKEN = 1
_CHUNK_BYTES = 8 << 20
_SHARD_SCHEMA = f"{SHARD_PAYLOAD_SCHEMA}, load long"
_SCORE_COLUMNS = ("n_tokens", "n_known", "unigram_score", "score")


@dataclass(frozen=True)
class SamplingConfig:
    """Priors for both model levels, Markov chain length, and target tokens per shard.

    Sampling runs for ``exchanges`` rounds, each synchronizing totals and then running ``sweeps``
    Gibbs sweeps. Samples from the first ``burn_in`` rounds are discarded and the rest are averaged.
    """

    context_prior: PitmanYorPrior = PitmanYorPrior(0.85, 10.0)
    root_prior: PitmanYorPrior = PitmanYorPrior(0.7, 100.0)
    exchanges: int = 3
    burn_in: int = 1
    sweeps: int = 2
    shard_tokens: int = 2_500_000


@dataclass(frozen=True)
class WordPartitioner:
    """Hash-partitions words into ``n_shards`` shards, salting frequent words to reduce skew.

    ``frequent`` is sorted, and ``spans`` holds the number of shards for each of its words.
    """

    n_shards: int
    frequent: np.ndarray
    spans: np.ndarray

    def shard_of(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the shard ID for each (word, context) pair."""
        shard_ids = words % self.n_shards
        frequent_idx = (
            pc.index_in(words, pa.array(self.frequent)).fill_null(-1).to_numpy()
        )
        salted_idx = np.flatnonzero(frequent_idx >= 0)
        shard_ids[salted_idx] += (
            mix64(contexts[salted_idx]) % self.spans[frequent_idx[salted_idx]]
        )
        shard_ids[salted_idx] %= self.n_shards
        return shard_ids

    def frequent_in(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the frequent words whose span starts at this shard, and those extending into it."""
        offsets = (
            shard_id + self.n_shards - self.frequent % self.n_shards
        ) % self.n_shards
        return (
            self.frequent[offsets == 0],
            self.frequent[(offsets > 0) & (offsets < self.spans)],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's persisted shards, training token count and vocabulary size."""

    stored: DataFrame
    buckets: Buckets
    sharding: WordPartitioner
    n_tokens: int
    n_words: int

    @property
    def shards(self) -> DataFrame:
        """One row per ``shard``, with predictions in ``data`` and training token count in ``load``."""
        return self.stored.drop("bucket")


def fit_language_model(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Train on the ``text`` column. Nulls are treated as empty, and rows are not deduplicated."""
    n_samples = (config.exchanges - config.burn_in) * config.sweeps
    if n_samples < 1:
        raise ValueError("The chain must be longer than its burn-in")
    texts = docs.select("text")
    partitioner, n_tokens, vocab_size = _compute_vocabulary_stats(
        texts, config.shard_tokens
    )
    priors = (config.context_prior, config.root_prior)

    def sample(round_idx: int, seating: Seating, totals: SeatingTotals) -> Seating:
        sweeps = range(round_idx * config.sweeps, (round_idx + 1) * config.sweeps)
        seating = seating.resampled(
            totals, priors, vocab_size, sweeps, round_idx >= config.burn_in
        )
        return (
            seating.averaged(n_samples)
            if round_idx == config.exchanges - 1
            else seating
        )

    def predict(seating: Seating, totals: SeatingTotals) -> ShardPredictions:
        return seating.predictions(totals, priors, vocab_size)

    buckets = Buckets(docs.sparkSession, "shard")
    checkpointer = IterationCheckpointer("language-model", buckets.write)
    shards = checkpointer.store(
        _initialize_seatings(texts, partitioner, config.context_prior.discount)
    )
    for step_fn in (
        *(partial(sample, round_idx) for round_idx in range(config.exchanges)),
        predict,
    ):
        shards = checkpointer.store(
            _map_shards_with_totals(shards, buckets, partitioner.n_shards, step_fn)
        )
    return LanguageModel(shards, buckets, partitioner, n_tokens, vocab_size)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the ``text`` column and return one row per ``doc_id`` with these columns:

    - ``n_tokens`` and ``n_known``: the token count, and how many of them were seen in training.
    - ``score`` and ``perplexity``: the text's log10 probability and per-token perplexity.
    - ``unigram_score``: the log10 probability under an add-one smoothed unigram baseline.

    Null text is treated as empty and has only the end-of-text token. A model trained on an empty
    corpus gives scores of 0. Rows with a null ID are dropped, rows that share an ID are scored as
    parts of one document, and other columns are ignored. Long texts are not truncated, and empty
    input returns no rows.

    Tokens are shuffled to their shards as packed payloads and scored as a stream. Per-document
    partial sums are shuffled the same way. A shard skewed by a very common bigram is replicated,
    and its tokens are split across the replicas by document.
    """
    n_partitions = shuffle_partitions(docs.sparkSession)
    unigram_denominator = model.n_tokens + model.n_words + 1

    def score_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark does not guarantee row order within a group, so buffer tokens until the model is read.
        scorer, pending_payloads = None, []
        for batch in batches:
            partial_scores = []
            for is_tokens, data in _iter_rows([batch.select(["is_tokens", "data"])]):
                if is_tokens:
                    pending_payloads.append(data)
                else:
                    scorer = Scorer(ShardPredictions(*unpack(data)))
                while scorer and pending_payloads:
                    partial_scores.append(
                        _compute_partial_scores(
                            scorer, *unpack(pending_payloads.pop()), unigram_denominator
                        )
                    )
            if partial_scores:
                doc_ids, *sums = map(np.concatenate, zip(*partial_scores))
                yield partition_by_shard(
                    _hash_ids(doc_ids) % n_partitions, doc_ids, *sums
                )

    def sum_partial_scores(payloads: pa.Table) -> pa.Table:
        partial_scores = pa.table(
            unpack_and_concat(payloads["data"].to_pylist()), ["doc_id", *_SCORE_COLUMNS]
        )
        by_document = partial_scores.group_by("doc_id", use_threads=False)
        sums = by_document.aggregate([(name, "sum") for name in _SCORE_COLUMNS])
        return sums.rename_columns(partial_scores.column_names)

    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), "text"
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    return (
        _group_by_shard(
            _group_shards_with_tokens(texts, model).applyInArrow(
                score_shard, SHARD_PAYLOAD_SCHEMA
            )
        )
        .applyInArrow(sum_partial_scores, schema)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in _SCORE_COLUMNS))
        .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
    )


def _group_shards_with_tokens(texts: DataFrame, model: LanguageModel) -> GroupedData:
    """Group ``is_tokens`` and ``data`` rows by shard replica, with predictions before tokens.

    Replica 0 is the persisted shard itself. Additional replicas get IDs after the last shard ID.
    """
    partitioner = model.sharding
    loads = (
        model.shards.select("shard", "load")
        .toArrow()
        .sort_by("shard")["load"]
        .to_numpy()
    )
    skew_threshold = 2 * math.ceil(loads.mean()) + 1
    n_replicas = 1 + loads // skew_threshold
    replica_offsets = partitioner.n_shards + lengths_to_offsets(n_replicas - 1)

    def replicate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, data in _iter_rows(batches):
            for replica_id in range(
                replica_offsets[shard_id], replica_offsets[shard_id + 1]
            ):
                yield pa.record_batch({"shard": [replica_id], "data": [data]})

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, lengths, words, contexts in _iter_token_chunks(batches):
            doc_ids = chunk["doc_id"].to_numpy()
            shard_ids = partitioner.shard_of(words, contexts)
            replica_ids = np.repeat(_hash_ids(doc_ids), lengths) % n_replicas[shard_ids]
            replica_ids = np.where(
                replica_ids == 0,
                shard_ids.view(np.int64),
                replica_offsets[shard_ids] + replica_ids - 1,
            )
            yield partition_by_shard(
                replica_ids,
                np.repeat(doc_ids, lengths),
                words,
                truncate_context_hash(contexts),
            )

    payloads = texts.mapInArrow(partition_tokens, SHARD_PAYLOAD_SCHEMA).withColumn(
        "is_tokens", F.lit(True)
    )
    if loads.max() >= skew_threshold:
        skewed_shards = model.shards.where(F.col("load") >= skew_threshold).select(
            "shard", "data"
        )
        replicas = skewed_shards.mapInArrow(replicate_shards, SHARD_PAYLOAD_SCHEMA)
        payloads = payloads.union(replicas.withColumn("is_tokens", F.lit(False)))
    predictions = model.stored.drop("load").withColumn("is_tokens", F.lit(False))
    return (
        model.buckets.bring_to(predictions, payloads)
        .sortWithinPartitions("bucket", "shard", "is_tokens")
        .groupBy("bucket", "shard")
    )


def _compute_partial_scores(
    scorer: Scorer,
    doc_ids: np.ndarray,
    words: np.ndarray,
    contexts: np.ndarray,
    unigram_denominator: int,
) -> list[np.ndarray]:
    """Return a token payload's document IDs and their partial sums for each score column."""
    counts, factors = scorer.look_up(words, contexts)
    starts, lengths = find_equal_runs(doc_ids)
    terms = (
        counts > 0,
        np.log10((counts + 1) / unigram_denominator),
        np.log10(factors),
    )
    return [doc_ids[starts], lengths, *(sum_by_run(term, lengths) for term in terms)]


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash IDs deterministically, so a retried task partitions every token the same way."""
    return (mix64(ids.view(np.uint64)) >> 1).view(np.int64)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Tokenize batches in chunks, yielding (rows, token counts per row, tokens, contexts)."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], _CHUNK_BYTES):
            blocks = iter_text_blocks(pc.ascii_lower(batch["text"][row_slice]))
            words, counts = map(
                np.concatenate, zip(*(block.words() for _, block in blocks))
            )
            offsets = lengths_to_offsets(counts + 1)
            tokens = np.full(offsets[-1] + 1, _BOUNDARY_TOKEN, np.uint64)
            tokens[concat_ranges(offsets[:-1] + 1, counts)] = words
            yield batch[row_slice], counts + 1, tokens[1:], tokens[:-1]


def _compute_vocabulary_stats(
    texts: DataFrame, tokens_per_shard: int
) -> tuple[WordPartitioner, int, int]:
    """Return the word partitioner, total token count and vocabulary size.

    The number of frequent words is at most four times the number of shards.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, _ in _iter_token_chunks(batches):
            yield pa.RecordBatch.from_struct_array(
                pc.value_counts(words.view(np.int64))
            )

    frequency_threshold = math.ceil(tokens_per_shard / 4)
    word_stats = (
        texts.mapInArrow(count_words, "values long, counts long")
        .groupBy("values")
        .agg(F.sum("counts").alias("n"))
        .groupBy(
            F.when(F.col("n") > frequency_threshold, F.col("values")).alias("word")
        )
        .agg(F.sum("n").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
    )
    n_tokens, vocab_size = (
        sum(word_stats[name].to_pylist()) for name in ("tokens", "words")
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_tokens / tokens_per_shard), parallelism)
    frequent_stats = word_stats.drop_null()
    words = frequent_stats["word"].to_numpy().view(np.uint64)
    spans = np.minimum(
        np.ceil(frequent_stats["tokens"].to_numpy() / frequency_threshold), n_shards
    )
    order = np.argsort(words)
    return (
        WordPartitioner(n_shards, words[order], spans[order].astype(np.uint64)),
        n_tokens,
        vocab_size,
    )


def _initialize_seatings(
    texts: DataFrame, partitioner: WordPartitioner, discount: float
) -> DataFrame:
    """Pre-aggregate bigram counts per chunk, merge them per shard, and build the initial seatings."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, contexts in _iter_token_chunks(batches):
            words, contexts, counts = aggregate_pair_counts(
                words, contexts, np.ones(len(words), np.int32)
            )
            yield partition_by_shard(
                partitioner.shard_of(words, contexts),
                words,
                contexts,
                counts.astype(np.int32),
            )

    def initialize_shard(payloads: pa.Table) -> pa.Table:
        shard_id = payloads["shard"][0].as_py()
        bigram_counts = aggregate_pair_counts(
            *unpack_and_concat(payloads["data"].to_pylist())
        )
        seating = initialize_seating(
            bigram_counts, *partitioner.frequent_in(shard_id), discount
        )
        return _build_shard_row(shard_id, seating.customers.sum(), seating)

    empty_payload = pack_arrays(
        [np.zeros(0, dtype) for dtype in (np.uint64, np.uint64, np.int32)]
    )
    shard_placeholders = texts.sparkSession.range(partitioner.n_shards).select(
        "id", F.lit(empty_payload)
    )
    payloads = texts.mapInArrow(count_bigrams, SHARD_PAYLOAD_SCHEMA).union(
        shard_placeholders
    )
    return _group_by_shard(payloads).applyInArrow(initialize_shard, _SHARD_SCHEMA)


def _map_shards_with_totals(
    shards: DataFrame,
    buckets: Buckets,
    n_shards: int,
    step_fn: Callable[[Seating, SeatingTotals], Sequence[np.ndarray]],
) -> DataFrame:
    """Apply ``step_fn`` to each shard's seating and the global totals for its words.

    Local totals are range-partitioned by word hash. Each reducer sums them and returns the global
    totals in the same order. A word is emitted once per shard, regardless of its frequency.
    """

    def emit_local_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, data in _iter_rows(batches):
            seating = Seating(*unpack(data))
            reducer_ids = (seating.words >> 32) * n_shards >> 32
            payloads = partition_by_shard(
                reducer_ids, seating.words, *seating.own_totals()
            )
            yield payloads.append_column(
                "sender", pa.array(np.full(len(payloads), shard_id))
            )

    def reduce_totals(local_totals: pa.Table) -> pa.Table:
        payloads = [unpack(data) for data in local_totals["data"].to_pylist()]
        sender_ids = np.repeat(
            local_totals["sender"].to_numpy(), [len(payload[0]) for payload in payloads]
        )
        words, *count_arrays = map(np.concatenate, zip(*payloads))
        _, word_idx = np.unique(words, return_inverse=True)
        responses = partition_by_shard(
            sender_ids,
            *(np.bincount(word_idx, counts)[word_idx] for counts in count_arrays),
        )
        reducer_ids = pa.repeat(local_totals["shard"][0], len(responses))
        return pa.table(responses.append_column("sender", reducer_ids))

    def update_shard(messages: pa.Table) -> pa.Table:
        state, *responses = messages.sort_by("sender")["data"].to_pylist()
        seating = Seating(*unpack(state))
        result = step_fn(seating, SeatingTotals(*unpack_and_concat(responses)))
        return _build_shard_row(
            messages["shard"][0].as_py(), seating.customers.sum(), result
        )

    message_schema = f"{SHARD_PAYLOAD_SCHEMA}, sender long"
    states = shards.select("shard", "data")
    global_totals = _group_by_shard(
        states.mapInArrow(emit_local_totals, message_schema)
    ).applyInArrow(reduce_totals, message_schema)
    bucketed_states = shards.drop("load").withColumn("sender", F.lit(-1).cast("long"))
    messages = buckets.bring_to(bucketed_states, global_totals)
    return messages.groupBy("bucket", "shard").applyInArrow(update_shard, _SHARD_SCHEMA)


def _group_by_shard(payloads: DataFrame) -> GroupedData:
    """Partition and group directly by shard ID, since hashing it would distribute shards unevenly."""
    with_partition_id = payloads.withColumn("place", F.col("shard").cast("int"))
    n_partitions = shuffle_partitions(payloads.sparkSession)
    return with_partition_id.repartitionById(n_partitions, "place").groupBy("place")


def _build_shard_row(
    shard_id: int, load: int, arrays: Sequence[np.ndarray]
) -> pa.Table:
    return pa.table(
        {"shard": [shard_id], "data": [pack_arrays(arrays)], "load": [int(load)]}
    )
