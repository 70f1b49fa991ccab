"""Mix data sources to target weights using only DataFrame operations.

1. A word budget is allocated to the sources by weight. Each target is capped at the source size times the maximum
   number of epochs.
2. Each source's documents are permuted and sampled in that order, epoch by epoch, until the target is met. Consecutive
   samples are grouped into blocks, which gives each source an exact block quota.
3. A binary tree recursively halves the shard range. Each node splits its blocks between its children with a
   multivariate hypergeometric draw. The result is distributed like a global shuffle of all blocks: shard sizes are
   equal to within one block, and every quota is met exactly.
4. Each shard takes its own range of every source's permuted blocks and shuffles its documents locally.

All randomness is hash-based, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coppice.functions.randomness import uniform
from coppice.llm.frames import checkpoint_frame, alias_passthrough_columns
from coppice.llm.words import WORD_PATTERN
from coppice.operators.ordered import OrderedGroups, row_count, total
from coppice.runtime import get_shuffle_partitions

# Maps a source's name and rank to its weight. Ranks are zero-based, in code point order, with nulls last.
WeightFunction = Callable[[Column, Column], Column]

# Maximum number of sources per tree node. Additional sources use additional trees over the same shards.
_SOURCES_PER_TREE = 256
_LEVELS_PER_STAGE = 6
# Multiplying by a prime larger than any quota permutes the block numbers modulo that quota.
_LARGE_PRIME = (1 << 61) - 1


def cycling_weights(*weights: float) -> WeightFunction:
    """Return a weight function that cycles through ``weights`` in source rank order."""
    return lambda _, rank: F.get(
        F.lit([float(weight) for weight in weights]), (rank % len(weights)).cast("int")
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a weight function that looks up sources by name. Unlisted and null sources get ``default``."""

    def lookup_weight(source: Column, _: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, source), F.lit(default))

    return lookup_weight


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling and sharding settings for a data mixture.

    Attributes:
        budget: Number of words to sample, as a multiple of the corpus word count.
        max_epochs: Maximum number of times a document is sampled.
        block_docs: Number of samples per block.
        shard_words: Target words per shard, the amount one task shuffles. There are at least ``min_shards`` shards.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 1
    block_docs: int = 8
    shard_words: int = 4_000_000
    min_shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_docs, self.shard_words, self.min_shards)
            < 1
        ):
            raise ValueError(
                "the budget must not be negative, and all sizes must be positive"
            )


class MixPlan(NamedTuple):
    """A sampling plan without the document text. A unit groups rows with equal ``doc_id`` and source/text hash.

    Attributes:
        units: ``doc_id``, ``content``, ``copies``, ``source``, ``size``, ``source_size`` and ``target``.
        draws: ``doc_id``, ``content``, ``epoch``, ``shard`` and the ``order`` within the shard.
    """

    units: DataFrame
    draws: DataFrame


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> MixPlan:
    """Compute how many times each document is sampled and assign each sample to a shard.

    Sizes are in words. Each source's sampled size is within half a document of its target. Null is treated as a regular
    source. Null, empty and blank texts have size 0 and are never sampled, nor are sources without a positive weight. If
    the budget exceeds what the epoch limit allows, every weighted source is sampled in full. Null ids are treated as
    regular ids. Rows with the same id, source and text are each counted and are sampled together. Other columns are
    ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    rows = alias_passthrough_columns(docs, "doc_id", "source", "text").select(
        "doc_id", "source", _content_hash(), size.alias("size")
    )
    units = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    # A stripe is a range partition of a source's permutation. It fits in one task regardless of the source size.
    shuffle_key = F.xxhash64(F.lit(mixture.seed), "doc_id", "content")
    stripe = F.shiftright(
        shuffle_key, 64 - (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    )
    units = checkpoint_frame(
        units.withColumns(
            {
                "words": F.col("size") * F.col("copies"),
                "turn": shuffle_key,
                "stripe": stripe,
            }
        )
    )

    stripes = units.groupBy("source", "stripe").agg(
        F.sum("words").alias("words"), F.count_if(F.col("words") > 0).alias("docs")
    )
    stripes = checkpoint_frame(stripes)
    sources, n_words = _compute_source_targets(stripes, mixture)
    sampled = checkpoint_frame(_sample_units(units, stripes, sources))
    n_shards = max(mixture.min_shards, math.ceil(n_words / mixture.shard_words))
    return MixPlan(
        sampled.select(
            "doc_id", "content", "copies", "source", "size", "source_size", "target"
        ),
        _assign_shards(sampled, n_shards, mixture),
    )


def mix_report(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``shards`` for each input row."""
    units, draws = plan_mix(docs, mixture)
    doc_shards = draws.groupBy("doc_id", "content").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    rows = _null_safe_join(units, doc_shards, ["doc_id", "content"], "left").withColumn(
        "shards", F.coalesce("shards", F.array())
    )
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("shards")).alias("taken"),
        "shards",
    )


def mix_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row with all its columns once per sample in :func:`plan_mix`, shuffled within each shard."""
    rows = alias_passthrough_columns(docs, "doc_id", "source", "text")
    sampled = _null_safe_join(
        rows.select("*", _content_hash()),
        plan_mix(docs, mixture).draws,
        ["doc_id", "content"],
    )
    ordered = sampled.repartitionByRange("shard", "order").sortWithinPartitions(
        "shard", "order"
    )
    return ordered.select(*rows.columns).toDF(*docs.columns)


def hypergeometric(
    population: Column, successes: Column, draws: Column, *keys: Column | str
) -> Column:
    """Sample the number of ``successes`` in ``draws`` from a ``population`` without replacement, seeded by ``keys``.

    Uses the Gumbel-max trick, computing each outcome's log weight from the previous one. Outcomes more than
    ``5 sqrt(n)`` from the mean are skipped: their total probability is below 1e-21 (Hoeffding), too small to be sampled
    at double precision.
    """
    mean = successes / F.greatest(population, F.lit(1)) * draws
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    low = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    high = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_best(state: Column, k: Column) -> Column:
        ratio = (
            (successes - k + 1)
            / k
            * (draws - k + 1)
            / (population - successes - draws + k)
        )
        log_weight = F.when(k == low, 0.0).otherwise(state["weight"] + F.log(ratio))
        score = log_weight - F.log(-F.log1p(-uniform("hypergeometric", 0, *keys, k)))
        return F.struct(
            log_weight.alias("weight"),
            F.greatest(state["best"], _named_struct(score=score, k=k)).alias("best"),
        )

    initial_state = _named_struct(
        weight=F.lit(0.0), best=_named_struct(score=F.lit(-math.inf), k=low)
    )
    return F.aggregate(F.sequence(low, high), initial_state, update_best)["best"]["k"]


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each source's ``quota`` of slots across shards, returning ``rank``, ``shard``, ``first`` and ``count``."""
    share = _named_struct(
        rank=F.col("rank"), first=F.lit(0).cast("long"), count=F.col("quota")
    )
    nodes = quotas.groupBy(
        F.floor(F.col("rank") / _SOURCES_PER_TREE).alias("tree")
    ).agg(
        F.lit(0).alias("low"),
        F.lit(n_shards).alias("high"),
        F.sort_array(F.collect_list(share)).alias("shares"),
    )
    low = F.col("low")
    high = F.col("high")
    middle = F.col("middle")
    pool = F.col("pool")

    def sample_left_count(state: Column, source: Column) -> Column:
        def update_state(count: Column) -> Column:
            remaining = {
                "pool": state["pool"] - source["count"],
                "draws": state["draws"] - count,
            }
            return _named_struct(
                **remaining, counts=F.array_append(state["counts"], count)
            )

        count = hypergeometric(
            state["pool"],
            source["count"],
            state["draws"],
            F.lit(seed),
            low,
            high,
            source["rank"],
        )
        return F.transform(F.array(count), update_state)[0]

    def left_share(source: Column, count: Column) -> Column:
        return source.withField("count", count)

    def right_share(source: Column, count: Column) -> Column:
        return _named_struct(
            rank=source["rank"],
            first=source["first"] + count,
            count=source["count"] - count,
        )

    split_cols = {
        "middle": F.shiftright(low + high + 1, 1),
        "pool": F.aggregate(
            F.col("shares")["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
    }
    # The left child gets its proportional share of the blocks, with stochastic rounding of the fractional part.
    rounding = F.pmod(F.xxhash64(F.lit(seed), "tree", low, high), high - low)
    left_size = F.call_function(
        "div", pool.cast("decimal(20)") * (middle - low) + rounding, high - low
    )
    initial_state = _named_struct(
        pool=pool, draws=left_size, counts=F.array().cast("array<long>")
    )
    left_counts = F.aggregate("shares", initial_state, sample_left_count)["counts"]
    children = F.array(
        _named_struct(
            low=low, high=middle, shares=F.zip_with("shares", "left", left_share)
        ),
        _named_struct(
            low=middle, high=high, shares=F.zip_with("shares", "left", right_share)
        ),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumns(split_cols)
            .withColumn("left", left_counts)
            .select("tree", F.inline(children))
            .filter(low < high)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "tree", "low"
            )
    return nodes.select(low.alias("shard"), F.inline("shares")).filter("count > 0")


def _compute_source_targets(
    stripes: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, float]:
    """Return each source's ``rank``, ``source_size``, ``source_docs`` and ``target``, and the budget in words.

    Uses water-filling: redistributing the excess until no target exceeds its cap gives ``min(cap, level * weight)``.
    With sources sorted by cap-to-weight ratio, the level is the maximum ratio of remaining budget to remaining weight.
    """
    sources = stripes.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sum("docs").alias("source_docs")
    )
    sources = checkpoint_frame(sources.withColumn("corpus", F.lit(0)))
    n_sources, corpus_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    budget = mixture.budget * (corpus_words or 0)

    by_name = OrderedGroups(
        sources, ["corpus"], [F.isnull("source"), "source"], n_sources
    )
    weight = F.greatest(
        mixture.weights(F.col("source"), F.col("rank")).cast("double"), F.lit(0.0)
    )
    ranked = checkpoint_frame(
        by_name.annotate(sources, before={"rank": row_count()}).withColumn(
            "weight", weight
        )
    )
    cap = F.col("source_size") * mixture.max_epochs
    weighted = ranked.filter("weight > 0")
    by_cap_ratio = OrderedGroups(
        weighted, ["corpus"], [-cap / F.col("weight"), "rank"], n_sources
    )
    running_totals = {"later_caps": total(cap), "later_weights": total("weight")}
    sums = by_cap_ratio.annotate(
        weighted, before=running_totals, overall={"caps": total(cap)}
    )
    remaining_budget = budget - (F.col("caps") - F.col("later_caps") - cap)
    level = (
        sums.agg(
            F.max(remaining_budget / (F.col("later_weights") + F.col("weight")))
        ).first()[0]
        or 0.0
    )
    return (
        ranked.withColumn(
            "target", F.least(cap.cast("double"), level * F.col("weight"))
        ),
        budget,
    )


def _sample_units(
    units: DataFrame, stripes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Add each unit's position in its source's permutation (``place``) and its sample count (``epochs``).

    A unit is sampled in every epoch in which the cumulative word count at its midpoint is below the target.
    """
    source_window = Window.partitionBy("source").orderBy("stripe")
    stripe_window = Window.partitionBy("source", "stripe").orderBy(
        "turn", "doc_id", "content"
    )

    def sum_before(value: Column | str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    stripe_offsets = stripes.select(
        "source",
        "stripe",
        sum_before("words", source_window).alias("words_before"),
        sum_before("docs", source_window).alias("docs_before"),
    )
    joined = _null_safe_join(
        units,
        _null_safe_join(stripe_offsets, sources, ["source"]),
        ["source", "stripe"],
    )
    midpoint = (
        F.col("words_before") + sum_before("words", stripe_window) + F.col("words") / 2
    )
    position = F.col("docs_before") + sum_before(
        (F.col("words") > 0).cast("long"), stripe_window
    )
    epochs = F.when(
        F.col("words") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    )
    return joined.withColumns(
        {"place": position, "epochs": F.greatest(epochs, F.lit(0))}
    ).drop("turn")


def _assign_shards(
    sampled: DataFrame, n_shards: int, mixture: MixtureConfig
) -> DataFrame:
    """Return one row per sample with its shard. Each source's samples are numbered consecutively from 0."""
    quotas = (
        sampled.groupBy("rank")
        .agg(F.ceil(F.sum("epochs") / mixture.block_docs).alias("quota"))
        .filter("quota > 0")
    )
    quotas = checkpoint_frame(quotas)
    shares = split_quotas(quotas, n_shards, mixture.seed).join(quotas, "rank")
    slots = shares.repartition(
        get_shuffle_partitions(sampled.sparkSession), "rank", "shard"
    ).withColumn(
        "slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    )
    permuted_slot = F.col("slot").cast("decimal(18)") * _LARGE_PRIME + F.xxhash64(
        F.lit(mixture.seed), "rank"
    )
    blocks = slots.select(
        "rank",
        F.pmod(permuted_slot, F.col("quota")).cast("long").alias("block"),
        "shard",
    )

    draws = sampled.filter("epochs > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    draw_index = F.col("epoch") * F.col("source_docs") + F.col("place")
    draws = draws.withColumn(
        "block", F.call_function("div", draw_index, F.lit(mixture.block_docs))
    )
    order = F.xxhash64(F.lit(mixture.seed), "epoch", "doc_id", "content")
    return draws.join(blocks, ["rank", "block"]).select(
        "doc_id", "content", "epoch", "shard", order.alias("order")
    )


def _content_hash() -> Column:
    return F.xxhash64(F.isnull("source"), "source", F.isnull("text"), "text").alias(
        "content"
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating null keys as equal."""
    right_aliases = {key: f"partner_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
