"""Mix sources to target weights on a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into
blocks with a fixed word count. The mix is a sequence of slots for those blocks. Slot i maps to the point i times
the golden ratio on a ring divided among the sources in proportion to their targets, so any contiguous range of
the mix approximates the target proportions. A source's k-th slot is then assigned its k-th block.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd, isqrt
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.columns import content_hash
from hireledger.llm.queues import assign_queue_positions
from hireledger.operators.ordered import (
    RunningAggregate,
    with_running_aggregates_in_slices,
    with_global_running_aggregates,
    split_into_sorted_slices,
)
from hireledger.operators.skew import skewed_join
from hireledger.session import get_shuffle_partitions
from hireledger.storage.scratch import stage, stage_compactly

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class CorpusInventory:
    """Inputs to a mix: the `documents`, their word counts (`sizes`), and the `sources` with their `source_size`."""

    documents: DataFrame
    key: Column
    sizes: DataFrame
    sources: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> Self:
        """Build an inventory by counting each document's words. This is the only text scan needed to plan a mix."""
        key = content_hash(id_col, source_col, text_col)
        columns = [
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            _queue_key(source_col),
        ]
        sizes = stage(
            documents.select(
                *columns, key.alias("key"), word_count(text_col).alias("size")
            )
        )
        sources = stage(
            sizes.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
        )
        return cls(documents, key, sizes, sources)


@dataclass(frozen=True)
class MixPlan:
    """A mix plan for an `inventory`: document positions (`placed`) and the assignment of blocks to `slots`."""

    inventory: CorpusInventory
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return the mix as document spans, to be read in `slot`, `offset` order.

        Each span covers `length` words of document `doc_id` from `source`, starting at word `start`, in one `epoch`.
        """
        return self._spans().select(
            "slot", "offset", "doc_id", "source", "epoch", "start", "length"
        )

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words used) and `source` for each document."""
        words_used = (
            self._spans().groupBy("key", "copy").agg(F.sum("length").alias("taken"))
        )
        doc_usage = self.placed.join(words_used, ["key", "copy"], "left").fillna(
            {"taken": 0}
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self) -> DataFrame:
        """Return each document with all its columns, once per epoch that uses at least half of its words.

        Only a source's last document can be partially used, so a target is missed by at most half that document.
        """
        epoch_usage = (
            self._spans()
            .groupBy("key", "copy", "epoch", "size")
            .agg(F.sum("length").alias("taken"))
        )
        selected = stage_compactly(
            epoch_usage.filter(2 * F.col("taken") >= F.col("size")).select(
                "key", "copy"
            )
        )
        keyed = self.inventory.documents.select(
            self.inventory.key.alias("key"), F.struct("*").alias("row")
        )
        return skewed_join(selected, keyed.dropDuplicates(["key"]), "key").select(
            "row.*"
        )

    def _spans(self) -> DataFrame:
        within_quota = self.placed.filter(
            (F.col("size") > 0) & (F.col("position") < F.col("quota"))
        )
        last_epoch = F.expr("(quota - 1 - position) div source_size")
        epochs = within_quota.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
        )
        epochs = epochs.withColumn(
            "begin", F.col("position") + F.col("epoch") * F.col("source_size")
        )
        epochs = epochs.withColumn(
            "end", F.least(F.col("begin") + F.col("size"), "quota")
        )
        overlapping_blocks = F.expr(
            f"sequence(begin div {self.block_words}, (end - 1) div {self.block_words})"
        )
        joined = epochs.withColumn("block", F.explode(overlapping_blocks)).join(
            self.slots, ["queue", "block"]
        )

        block_begin = F.col("block") * self.block_words
        begin = F.greatest("begin", block_begin)
        end = F.least("end", block_begin + self.block_words)
        span_columns = {
            "offset": begin - block_begin,
            "start": begin - F.col("begin"),
            "length": end - begin,
        }
        return joined.withColumns(span_columns)


def mix_sources(
    inventory: CorpusInventory,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1_024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_words` (default: the corpus size), allocated by `weights` (`source`, `weight`).

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed by weight.
    Targets are rounded to the nearest word, and the mix is deterministic for a given input and seed.

    Null is treated as a regular source. Sources without a positive, finite weight are allocated nothing, and
    multiple weights for a source are summed. Null and blank texts have no words and are never selected; long texts
    span multiple blocks. Duplicate rows and rows with duplicate ids count as separate documents. Empty input gives
    an empty mix. Only the inventory's id, text and source columns are read.
    """
    if block_words < 1 or max_epochs < 0:
        raise ValueError("block_words must be positive, and max_epochs not negative")
    targets = _allocate_targets(inventory.sources, weights, total_words, max_epochs)
    quota = F.round("target").cast("long")
    num_blocks = F.expr(f"(quota + {block_words - 1}) div {block_words}")
    plan = split_into_sorted_slices(
        targets.withColumn("quota", quota).withColumn("blocks", num_blocks), ["queue"]
    )
    quotas = plan.select("queue", "source_size", "target", "quota")
    positions = skewed_join(
        assign_queue_positions(inventory.sizes, seed),
        quotas,
        "queue",
        keys_from=inventory.sizes,
    )
    return MixPlan(
        inventory, stage_compactly(positions), _build_schedule(plan), block_words
    )


def assign_cyclic_weights(
    inventory: CorpusInventory, cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    order = [F.asc_nulls_last("source")]
    ranked = with_global_running_aggregates(
        split_into_sorted_slices(inventory.sources, order),
        order,
        rank=RunningAggregate(F.sum, F.lit(1)),
    )
    return ranked.select(
        "source",
        F.lit(list(cycle))[F.coalesce("rank", F.lit(0)) % len(cycle)].alias("weight"),
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride near `num_slots` / golden ratio that is coprime to `num_slots`, so it visits each point once.

    Picks the nearby candidate with the smallest sum of continued fraction terms, which spreads points most evenly.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total += dividend // stride
            dividend, stride = stride, dividend % stride
        return total

    ideal = (isqrt(5 * num_slots * num_slots) - num_slots) // 2
    candidates = sorted(
        range(max(1, ideal - 100), ideal + 101), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if gcd(stride, num_slots) == 1),
        key=sum_partial_quotients,
    )


def _queue_key(source_col: str) -> Column:
    return F.xxhash64(F.isnull(source_col), F.col(source_col).cast("string")).alias(
        "queue"
    )


def _allocate_targets(
    sources: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until no new source is capped."""
    weight = F.col("weight").cast("double")
    cap = max_epochs * F.col("source_size")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_queue_key("source")).agg(
        F.sum(weight).alias("weight")
    )
    sources = stage(sources.join(source_weights, "queue", "left").fillna({"weight": 0}))

    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        available_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        remaining_words = (
            available_words if total_words is None else total_words
        ) - capped_words
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = remaining_words / uncapped_weight


def _build_schedule(plan: DataFrame) -> DataFrame:
    """Return each `slot` with its assigned `queue` and its rank among that queue's slots (`block`).

    The ring has one point per block, so each source is assigned exactly as many slots as it has blocks.
    """
    spark = plan.sparkSession
    num_slots, num_sources = plan.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    ranges = with_global_running_aggregates(
        plan, ["queue"], low=RunningAggregate(F.sum, F.col("blocks"))
    ).fillna({"low": 0})
    ranges = ranges.filter("blocks > 0").select(
        "queue", "low", (F.col("low") + F.col("blocks") - 1).alias("high")
    )

    # Bin points and ranges into equal-width sectors to turn the range join into an equi-join.
    width = num_slots // max(num_sources, 1) + 1
    ranges = stage(
        ranges.withColumn(
            "sector", F.explode(F.expr(f"sequence(low div {width}, high div {width})"))
        )
    )
    point = F.expr(
        f"cast(cast(id as decimal(19)) * {golden_ratio_stride(num_slots)} % {max(num_slots, 1)} as long)"
    )
    points = spark.range(num_slots).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    assigned = skewed_join(
        points.withColumn("sector", F.expr(f"point div {width}")), ranges, "sector"
    )

    slice_id = F.expr(
        f"slot div {num_slots // get_shuffle_partitions(spark) + 1}"
    ).alias("_slice")
    assigned = assigned.filter(
        F.col("point").between(F.col("low"), F.col("high"))
    ).select("queue", "slot", slice_id)
    return with_running_aggregates_in_slices(
        assigned, ["queue"], ["slot"], block=RunningAggregate(F.sum, F.lit(1))
    ).fillna({"block": 0})
