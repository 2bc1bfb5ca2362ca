"""Mix sources according to target weights, using only built-in Spark functions.

The words of each source are packed into fixed-length blocks. For each output shard, the number of
slots per source is sampled from a multinomial distribution. Each source's draws are then mapped to
its blocks by a pseudorandom permutation, reseeded for every epoch (pass over the source), and
joined to the blocks by index. Planning uses only word counts; the text is joined in at the end. All
randomness comes from seeded hashes, so results are deterministic across reruns and task retries.

Null text counts as zero words, and a null source is treated as a separate source. Rows with a null
id are dropped, rows are deduplicated by id, and other columns are ignored. Long documents span
multiple blocks, and empty input produces an empty mix. There is no limit on the size or number of
sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.functions.columns import named
from tallydiff.llm.documents import deduplicate_by_key
from tallydiff.llm.matches import let
from tallydiff.llm.text_block import WHITE_SPACE, WORD_PATTERN
from tallydiff.plans.joins import skew_join
from tallydiff.plans.ordered import with_running_sums
from tallydiff.plans.sizing import shuffle_partitions
from tallydiff.plans.workspace import materialize

_PERMUTATION_ROUNDS = 24
_DRAWS_PER_ROW = 1 << 14


@dataclass(frozen=True)
class MixLayout:
    """Output layout: words per block, average blocks per shard, and the random seed."""

    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``source`` and ``size`` (word count)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = docs.select(
        "doc_id", "source", size.alias("size"), _content_hash().alias("version")
    )
    return materialize(
        deduplicate_by_key(sizes, "doc_id", "version").drop("version"), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = sizes.select(_source_key(), "source").distinct()
    cycle_index = (F.col("number") - 1) % len(weight_cycle)
    return with_running_sums(sources, ["key"], number=F.lit(1)).select(
        "source",
        F.get(F.lit(list(weight_cycle)), cycle_index.cast("int")).alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_passes: float
) -> DataFrame:
    """Return a materialized DataFrame of ``source``, ``source_size`` and ``target`` word count.

    ``budget`` times the total word count is allocated in proportion to ``weight``. Each target is
    capped at ``max_passes`` times the source size, and the excess is redistributed until no target
    exceeds its cap. Sources without a positive weight get a target of zero, and multiple weights
    for the same source are summed.
    """
    zero = F.lit(0.0)
    sources = (
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), zero).alias("weight"),
        )
        .where(F.isnotnull("source_size"))
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * float(max_passes)).otherwise(zero)
    # Water-filling: sources reach their caps in this order. Each row computes the words per unit of
    # weight assuming exactly the preceding sources are capped; the true level is the maximum.
    sort_keys = [F.try_divide(cap, weight), "source"]
    cumulative = with_running_sums(
        sources, sort_keys, words=size, caps=cap, weights=weight
    )
    words_per_weight = F.try_divide(
        budget * F.col("words_total") - (F.col("caps") - cap),
        F.col("weights_total") - (F.col("weights") - weight),
    )
    target = F.least(cap, weight * cumulative.agg(F.max(words_per_weight)).scalar())
    return materialize(
        cumulative.select("source", "source_size", target.alias("target")), "targets"
    )


def with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each document's source."""
    keyed_targets = targets.select(_source_key(), "source_size", "target")
    return skew_join(
        sizes.select("*", _source_key()), keyed_targets, ["key"], "left"
    ).drop("key")


def plan_mix(
    sizes: DataFrame, targets: DataFrame, layout: MixLayout = MixLayout()
) -> DataFrame:
    """Return the mix plan, with one row per document span.

    ``shard``, ``slot`` and ``offset`` (in words) give the output position. ``doc_id``,
    ``first_word`` and ``n_words`` identify the span, and ``source`` and ``epoch`` identify the pass
    that sampled it. Each source contributes exactly its target word count, and no word repeats
    until all of the source's words have been used, so the last block of an epoch may be partial.
    """
    quotas = _compute_quotas(targets, layout)
    slots = _assign_blocks(_generate_draws(quotas, layout), layout)
    n_words = F.least("n_words", F.col("room") - F.col("offset"))
    return (
        slots.hint("merge")
        .join(_split_into_blocks(sizes, quotas, layout), ["key", "block"])
        .withColumn("n_words", n_words)
        .where("n_words > 0")
        .select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "doc_id",
            "first_word",
            "n_words",
        )
    )


def build_mixed_blocks(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``shard``, ``slot``, ``source`` and ``words`` per block, ready to write by shard."""
    joined = _join_plan_to_documents(
        docs.select("doc_id", "source", "text"), plan, "doc_id"
    )
    spans = let(
        F.regexp_extract_all("doc.text", F.lit(WORD_PATTERN), 0),
        lambda words: F.transform(
            "stretches", lambda s: s.withField("words", _slice_words(words, s))
        ),
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "words")))
    return (
        joined.select(F.inline(spans))
        .groupBy("shard", "slot", "source")
        .agg(F.flatten(sorted_spans["words"]).alias("words"))
    )


def build_mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the sampled rows of ``docs``, once per epoch in which they are sampled.

    If an epoch samples only some of a document's blocks, its text is trimmed to those words.
    """
    n_sampled = F.aggregate(
        "stretches.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n
    )

    def trim_text(words: Column) -> Column:
        parts = F.flatten(
            F.transform("stretches", lambda span: _slice_words(words, span))
        )
        return F.when(n_sampled == F.size(words), F.col("doc.text")).otherwise(
            F.array_join(parts, "")
        )

    text = let(
        F.regexp_extract_all("doc.text", F.lit(f"{WORD_PATTERN}[{WHITE_SPACE}]*"), 0),
        trim_text,
    )
    joined = _join_plan_to_documents(docs, plan, "doc_id", "epoch")
    return joined.select(F.inline(F.array(F.col("doc").withField("text", text))))


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris, Rogaway 2012), which needs no lookup table or sort.
    Each round pairs up all indexes, and a hash of each pair decides whether to swap it.
    """

    def apply_round(current: Column, round_id: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_id), size) - current, size)
        return F.when(
            F.xxhash64(seed, round_id, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)),
        index.cast("long"),
        apply_round,
    )


def _content_hash() -> Column:
    return F.xxhash64("text", "source")


def _source_key() -> Column:
    """Return a null-safe join and sort key for ``source``, with null sorted last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("key")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_quotas(targets: DataFrame, layout: MixLayout) -> DataFrame:
    """Compute each source's target word count, blocks per epoch and total block quota."""

    def count_blocks(n_words: Column) -> Column:
        return _integer_divide(n_words + layout.block_words - 1, layout.block_words)

    size = F.col("source_size")
    target_words = F.round("target").cast("long")
    quota = _integer_divide(target_words, size) * count_blocks(size) + count_blocks(
        target_words % size
    )
    sources = targets.where(size > 0).select(
        _source_key(),
        "source",
        "source_size",
        target_words.alias("wanted"),
        count_blocks(size).alias("pass_blocks"),
        quota.alias("quota"),
    )
    cumulative = with_running_sums(
        sources, ["key"], words_end=size, tickets_end=F.col("quota")
    )
    return materialize(cumulative, "quotas")


def _generate_draws(quotas: DataFrame, layout: MixLayout) -> DataFrame:
    """Generate each source's draws (``draw`` from 0 to quota - 1) and assign each a ``shard``.

    Each slot samples a ``ticket`` (global draw index) with replacement, so per-shard counts are
    multinomial with probabilities proportional to the quotas. Sampling variance would leave small
    sources far from their targets, so draws over quota are dropped and any shortfall is assigned
    to random shards.
    """
    spark = quotas.sparkSession
    seed = F.lit(layout.seed)
    quota = F.col("quota")
    n_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(1, round(n_slots / layout.shard_blocks))

    chunk_starts = F.sequence(F.lit(0), quota - 1, F.lit(_DRAWS_PER_ROW))
    draw_indexes = F.sequence(
        "first", F.least(F.col("first") + _DRAWS_PER_ROW, quota) - 1
    )
    all_draws = (
        quotas.where(quota > 0)
        .withColumn("first", F.explode(chunk_starts))
        .repartition(shuffle_partitions(spark), "key", "first")
        .withColumn("draw", F.explode(draw_indexes))
        .withColumn("ticket", F.col("tickets_end") - quota + F.col("draw"))
    )
    samples = spark.range(n_slots).select(
        (F.col("id") % n_shards).alias("shard"),
        F.pmod(F.xxhash64(seed, "id"), F.lit(n_slots)).alias("ticket"),
    )
    # Force sort-merge joins to avoid a broadcast: size estimates miss the rows added by explode.
    counts = (
        samples.join(all_draws.hint("merge"), "ticket").groupBy("key", "shard").count()
    )
    running_count = F.sum("count").over(Window.partitionBy("key").orderBy("shard"))
    sampled_draws = counts.withColumn("end", running_count).select(
        "key",
        "shard",
        F.explode(F.sequence(F.col("end") - F.col("count"), F.col("end") - 1)).alias(
            "draw"
        ),
    )
    fallback_shard = F.pmod(F.xxhash64(seed, "key", "draw"), F.lit(n_shards))
    assignments = all_draws.join(sampled_draws.hint("merge"), ["key", "draw"], "left")
    return assignments.withColumn("shard", F.coalesce("shard", fallback_shard))


def _assign_blocks(draws: DataFrame, layout: MixLayout) -> DataFrame:
    """Assign each draw a ``slot`` in its shard, a ``block`` and a word capacity (``room``)."""
    seed = F.lit(layout.seed)
    size = F.col("source_size")
    block_size = layout.block_words
    epoch = _integer_divide(F.col("draw"), F.col("pass_blocks"))
    index = F.col("draw") % F.col("pass_blocks")
    # A source's trailing partial block is not permuted, so each draw's capacity is known up front.
    full_blocks = _integer_divide(size, block_size)
    permuted_index = permute_index(index, full_blocks, F.col("pass_seed"))
    remaining_words = F.least(size, F.col("wanted") - epoch * size) - index * block_size
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("draw", "key", seed), "ticket"
    )
    return draws.withColumn("pass_seed", F.xxhash64(seed, "key", epoch)).select(
        "key",
        "source",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        epoch.alias("epoch"),
        F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
        F.least(remaining_words, F.lit(block_size)).alias("room"),
    )


def _split_into_blocks(
    sizes: DataFrame, quotas: DataFrame, layout: MixLayout
) -> DataFrame:
    """Concatenate each source's documents in random order and split them at block boundaries."""
    size = F.col("size")
    start = F.col("start")
    block_size = layout.block_words
    source_starts = quotas.select(
        "key", (F.col("words_end") - F.col("source_size")).alias("base")
    )
    docs = sizes.where(size > 0).select(_source_key(), "doc_id", "size")
    sort_keys = ["key", F.xxhash64(F.lit(layout.seed), "doc_id"), "doc_id"]
    doc_offsets = with_running_sums(
        skew_join(docs, source_starts, ["key"], "left"), sort_keys, end=size
    )
    blocks = F.sequence(
        _integer_divide(start, block_size),
        _integer_divide(start + size - 1, block_size),
    )
    block_start = F.col("block") * block_size
    span_start = F.greatest(start, block_start)
    span_end = F.least(start + size, block_start + block_size)
    return (
        doc_offsets.withColumn("start", F.col("end") - size - F.col("base"))
        .withColumn("block", F.explode(blocks))
        .select(
            "key",
            "block",
            "doc_id",
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )
    )


def _join_plan_to_documents(docs: DataFrame, plan: DataFrame, *keys: str) -> DataFrame:
    """Group spans by ``keys`` and join them to their ``doc``, so each text is shuffled once."""
    span = F.struct("first_word", "n_words", "shard", "slot", "offset", "source")
    grouped_spans = plan.groupBy(*keys).agg(
        F.sort_array(F.collect_list(span)).alias("stretches")
    )
    versioned_docs = docs.select(
        "doc_id",
        _content_hash().alias("version"),
        F.struct(*map(named, docs.columns)).alias("doc"),
    )
    return deduplicate_by_key(versioned_docs, "doc_id", "version").join(
        grouped_spans, "doc_id"
    )


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(
        words, (span["first_word"] + 1).cast("int"), span["n_words"].cast("int")
    )
