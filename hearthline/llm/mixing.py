"""Mix sources to target weights using Pareto order sampling.

The method is from Rosén, "On sampling with probability proportional to size" (1997). A source whose target is r
times its size contributes floor(r) guaranteed copies of every document. To fill the remainder, documents are ranked
by the odds of a uniform random number divided by the odds of their inclusion probability, and are selected in that
order until the sample reaches its target word count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    regexp_count,
    struct,
    when,
)

from hearthline.errors import InputError
from hearthline.llm.corpus import deduplicate_by_id
from hearthline.llm.words import WORD_PATTERN
from hearthline.operators.ordered import BlockedOrder, with_range_blocks
from hearthline.operators.skew import broadcast_or_salted_join
from hearthline.sources.folders import Scratch, materialize

# Blocks per unit of log rank, chosen so that a block holds at most about a thousandth of a source.
_BLOCKS_PER_UNIT = 256
_MAX_ABS_LOG_ODDS = 40.0


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a data mix.

    Attributes:
        total: The size of the mix, as a multiple of the corpus word count.
        max_repeats: The cap on a source's target, as a multiple of its size. The excess is redistributed by weight.
        importance: A SQL expression over a document's `size`. Inclusion probabilities within a source are
            proportional to it. The default slightly favors full documents over stubs.
        seed: The random seed. Runs with the same seed produce the same sample.
    """

    total: float = 1.5
    max_repeats: float = 2.0
    importance: str = "ln(1 + size)"
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    order = BlockedOrder("everything", "block", ["source"])
    sources = with_range_blocks(
        docs.select("source").distinct().withColumn("everything", lit(0)), order
    )
    numbered_df = order.with_running_sum(sources, "number", lit(1))
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return numbered_df.select(
        "source",
        weights[((col("number") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each document in the mix. `weights` has one `weight` row per `source`.

    Returns `doc_id`, its `size` in words, its source's `source_size` and `target`, the words `taken`, `copies` and
    `source`. A source's sampled word count is within half a document of its target, regardless of document length.

    A null source is a separate source. A source with no positive weight or no words contributes nothing. Null or
    empty text has size 0 and gets only the guaranteed copies. Rank ties are broken by id. Null and duplicate ids are
    handled by `deduplicate_by_id`. Empty input returns no rows. Other columns are ignored.
    """
    sample_df, _ = _sample_documents(deduplicate_by_id(docs), weights, config)
    return sample_df.withColumn("copies", expr("certain + int(drawn)")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "stratum.source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the full document rows, each repeated as many times as `plan_mix` specifies. Copies keep their id.

    A sample is a prefix of its source's ranking, so each row only needs to be compared with the source's cutoff rank.
    No text is shuffled as long as one row per source can be broadcast.
    """
    docs = deduplicate_by_id(docs)
    sample_df, targets = _sample_documents(docs, weights, config)
    cutoffs = (
        sample_df.filter("drawn")
        .groupBy("stratum")
        .agg(expr("max(struct(rank, doc_id)) AS last_drawn"))
    )
    sources = materialize(targets.join(cutoffs, "stratum", "left"), "sample-ends")
    ranked_df = _with_pareto_rank(
        docs.select(*_document_stats_columns(), struct("*").alias("row")),
        sources,
        config,
    )
    num_copies = expr(
        "int(certain) + if(size > 0 AND struct(rank, doc_id) <= last_drawn, 1, 0)"
    )
    return ranked_df.select("row", explode(array_repeat(lit(0), num_copies))).select(
        "row.*"
    )


def _sample_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document statistics, rank and `drawn` flag, along with the per-source targets."""
    if config.total < 0 or config.max_repeats < 0:
        raise InputError(f"a mix cannot be negative: {config}")
    doc_sizes = materialize(docs.select(*_document_stats_columns()), "sizes")
    targets = _allocate_targets(
        doc_sizes, weights.select(_stratum_key(), "weight"), config
    )
    ranked_df = _with_pareto_rank(doc_sizes, targets, config)
    cumulative_df = BlockedOrder(
        "stratum", "block", ["rank", "doc_id"]
    ).with_running_sum(ranked_df, "so_far", col("size"))
    is_sampled = "size > 0 AND so_far - size / 2 <= target - certain * source_size"
    return cumulative_df.withColumn("drawn", expr(is_sampled)), targets


def _document_stats_columns() -> list[Column]:
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    return [col("doc_id").cast("long"), _stratum_key(), word_count]


def _stratum_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _allocate_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources until no more hit their cap."""
    source_totals = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimal so that the result does not depend on row order.
        F.sum(expr(f"CAST(size * ({config.importance}) AS decimal(28, 6))"))
        .cast("double")
        .alias("mass"),
    )
    weighted_df = source_totals.join(weights, "stratum", "left").withColumn(
        "weight", expr("greatest(double(weight), 0D)")
    )
    cap = col("source_size") * config.max_repeats
    with Scratch(doc_sizes.sparkSession, "sources") as scratch:
        sources = scratch.table(weighted_df, "sources")
        words_per_weight, prev_num_capped = 0.0, -1
        while True:
            is_capped = col("weight") * words_per_weight >= cap
            num_capped, remaining_words, remaining_weight = sources.agg(
                count_if(is_capped),
                F.sum("source_size") * config.total
                - F.sum(col("source_size") * is_capped.cast("int"))
                * config.max_repeats,
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            if num_capped <= prev_num_capped or not remaining_weight:
                break
            words_per_weight, prev_num_capped = (
                remaining_words / remaining_weight,
                num_capped,
            )
        return materialize(
            sources.withColumn("target", least(col("weight") * words_per_weight, cap)),
            "targets",
        )


def _with_pareto_rank(
    docs: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the source's columns, the guaranteed copy count (`certain`), the log Pareto `rank` and the rank's `block`."""
    uniform = (
        f"(shiftrightunsigned(xxhash64(doc_id, {config.seed}), 12) + 0.5D) / {2**52}"
    )
    inclusion_prob = (
        f"try_divide((target - certain * source_size) * ({config.importance}), mass)"
    )
    return (
        broadcast_or_salted_join(docs, sources, ["stratum"], "inner", sources.count())
        .withColumn(
            "certain", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rank", _log_odds(expr(uniform)) - _log_odds(expr(inclusion_prob)))
        .withColumn("block", floor(col("rank") * _BLOCKS_PER_UNIT))
    )


def _log_odds(probability: Column) -> Column:
    logit = when(probability >= 1, _MAX_ABS_LOG_ODDS).when(
        probability > 0, log(probability / (1 - probability))
    )
    return logit.otherwise(-_MAX_ABS_LOG_ODDS)
