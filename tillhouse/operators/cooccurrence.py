"""Exact item co-occurrence counts for baskets of any size.

Input rows are distinct (`basket`, `item`) pairs. Enumerating a basket's pairs is quadratic in its
size, so only baskets with at most `SMALL_BASKET_THRESHOLD` frequent items are expanded. Large
baskets are instead probed for candidate pairs with a join.

A pair that appears in no small basket must appear in `min_baskets` large ones to be frequent. The
smallest of these is not among the `min_baskets - 1` largest baskets of either item, so those are
skipped during candidate generation (prefix filtering; Chaudhuri et al., "A Primitive Operator for
Similarity Joins", 2006). An outlier basket therefore generates no candidates but still counts
toward support. Likewise, a basket generates a pair of two rare items only if another large basket
shares two of its rare items.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.operators.rows import join_aggregate, union_by_name
from tillhouse.sources.scratch import ScratchFolder, saved

SMALL_BASKET_THRESHOLD = 64
# Candidate generation splits a large basket into blocks of about this many items, one per task.
ITEMS_PER_BLOCK = 1024
# An item is rare if it is in at most this many large baskets, which keeps their self-join cheap.
RARE_ITEM_THRESHOLD = 16


def find_frequent_pairs(
    lines: DataFrame,
    min_baskets: int,
    wanted: Column | None = None,
    small_basket: int = SMALL_BASKET_THRESHOLD,
) -> DataFrame:
    """Return item pairs `a` < `b` with a support count (`baskets`) of at least `min_baskets`.

    `wanted` is a predicate on `a` and `b` that filters pairs before they are shuffled.
    """
    with ScratchFolder(lines.sparkSession) as scratch:
        frequent = scratch.save(_filter_frequent_items(lines, min_baskets))
        return saved(
            _FrequentPairMiner(
                scratch, frequent, [], min_baskets, small_basket, wanted
            ).counts()
        )


def frequent_sets(
    lines: DataFrame,
    min_baskets: int,
    max_size: int,
    small_basket: int = SMALL_BASKET_THRESHOLD,
) -> DataFrame:
    """Return itemsets of size 2 to `max_size` that appear in at least `min_baskets` baskets.

    Each row has a sorted `items` array and its support count, `baskets`. Itemsets grow one item at
    a time: those with a given prefix are found by mining frequent pairs among the prefix's frequent
    extensions, within the baskets that contain the prefix.
    """
    with ScratchFolder(lines.sparkSession) as scratch:
        lines = scratch.save(_filter_frequent_items(lines, min_baskets))
        itemsets, prefix = [], []
        for size in range(2, max_size + 1):
            miner = _FrequentPairMiner(
                scratch, lines, prefix, min_baskets, small_basket
            )
            counts = scratch.save(miner.counts())
            itemsets.append(
                counts.select(array(*prefix, "a", "b").alias("items"), "baskets")
            )
            if size < max_size:
                occurrences = miner.occurrences().join(
                    counts, [*prefix, "a", "b"], "left_semi"
                )
                prefix = [*prefix, f"item_{size - 1}"]
                lines = scratch.save(
                    occurrences.withColumnsRenamed({"a": prefix[-1], "b": "item"})
                )
        return saved(union_by_name(itemsets))


def _filter_frequent_items(lines: DataFrame, min_baskets: int) -> DataFrame:
    frequent = lines.groupBy("item").count().filter(col("count") >= min_baskets)
    return join_aggregate(lines, frequent, ["item"], "left_semi").select(
        "basket", "item"
    )


class _FrequentPairMiner:
    """Mines frequent pairs independently within each group of the `by` columns."""

    def __init__(
        self,
        scratch: ScratchFolder,
        lines: DataFrame,
        by: Sequence[str],
        min_baskets: int,
        small_basket: int,
        wanted: Column | None = None,
    ) -> None:
        self.scratch = scratch
        self.wanted = lit(True) if wanted is None else wanted
        self.by, self.min_baskets = list(by), min_baskets
        self.basket = [*by, "basket"]
        self.item = [*by, "item"]
        self.pair = [*by, "a", "b"]

        basket_sizes = lines.groupBy(*self.basket).agg(count("*").alias("size"))
        large_baskets = scratch.save(basket_sizes.filter(col("size") > small_basket))
        self.in_small = self._expand(
            lines.join(large_baskets, self.basket, "left_anti")
        )
        self.small_counts = self.in_small.groupBy(*self.pair).agg(
            count("*").alias("baskets")
        )
        self.in_large = None
        if not large_baskets.isEmpty():
            self.small_counts = scratch.save(self.small_counts)
            self.in_large = scratch.save(
                self._ask(scratch.save(lines.join(large_baskets, self.basket)))
            )

    def counts(self) -> DataFrame:
        """Return the frequent pairs with their exact support count, `baskets`."""
        counts = self.small_counts
        if self.in_large is not None:
            large_counts = self.in_large.select(*self.pair, lit(1).alias("baskets"))
            combined = counts.unionByName(large_counts)
            counts = combined.groupBy(*self.pair).agg(F.sum("baskets").alias("baskets"))
        return counts.filter(col("baskets") >= self.min_baskets)

    def occurrences(self) -> DataFrame:
        """Return (basket, pair) rows: complete for frequent pairs, partial for other pairs."""
        return (
            self.in_small
            if self.in_large is None
            else self.in_small.unionByName(self.in_large)
        )

    def _expand(self, small_lines: DataFrame) -> DataFrame:
        baskets = small_lines.groupBy(*self.basket).agg(
            sort_array(collect_list("item")).alias("items")
        )
        following_items = F.slice("items", col("place") + 2, F.size("items"))
        exploded = baskets.select("*", posexplode("items").alias("place", "a"))
        return exploded.select(
            *self.basket, "a", explode(following_items).alias("b")
        ).filter(self.wanted)

    def _ask(self, large_lines: DataFrame) -> DataFrame:
        """Find the large baskets containing each candidate pair, joining on its rarer item first."""
        item_support = self.scratch.save(large_lines.groupBy(*self.item).count())
        large_candidates = self._propose(large_lines, item_support).withColumn(
            "baskets", lit(0)
        )
        combined = self.small_counts.union(large_candidates)
        pairs = combined.groupBy(*self.pair).agg(F.max("baskets").alias("baskets"))
        for side in ("a", "b"):
            pairs = pairs.join(
                item_support.toDF(*self.by, side, f"reach_{side}"), [*self.by, side]
            )
        a_is_rarer = col("reach_a") <= col("reach_b")
        rarer_item = when(a_is_rarer, col("a")).otherwise(col("b")).alias("item")
        can_be_frequent = (
            col("baskets") + least("reach_a", "reach_b") >= self.min_baskets
        )
        candidates = pairs.filter(can_be_frequent).select(*self.pair, rarer_item)
        other_item = when(col("item") == col("a"), col("b")).otherwise(col("a"))
        return (
            candidates.join(large_lines, self.item)
            .withColumn("item", other_item)
            .join(large_lines, [*self.basket, "item"], "left_semi")
            .select(*self.basket, "a", "b")
        )

    def _propose(self, large_lines: DataFrame, item_support: DataFrame) -> DataFrame:
        """Generate candidate pairs that could be frequent based on large baskets alone."""
        largest_first = Window.partitionBy(*self.item).orderBy(desc("size"), "basket")
        skipped = large_lines.withColumn(
            "rank", row_number().over(largest_first)
        ).filter(col("rank") < self.min_baskets)
        remaining = large_lines.join(skipped, [*self.basket, "item"], "left_anti")
        remaining = remaining.join(
            self._lonely(large_lines, item_support), [*self.basket, "item"], "left"
        )
        remaining = self.scratch.save(remaining)
        num_blocks = ceil(col("size") / ITEMS_PER_BLOCK)
        item_block = pmod(xxhash64("item"), num_blocks).alias("block")
        all_blocks = explode(sequence(lit(0), num_blocks - 1)).alias("block")
        left = remaining.filter("lonely IS NULL").select(
            *self.basket, "item", item_block
        )
        right = remaining.select(
            *self.basket, col("item").alias("other"), "lonely", all_blocks
        )
        # Force a sort-merge join: a broadcast would leave a basket's blocks in the task that read it.
        paired = left.hint("merge").join(right, [*self.basket, "block"])
        pair_cols = [
            least("item", "other").alias("a"),
            greatest("item", "other").alias("b"),
        ]
        return (
            paired.filter("item < other OR lonely")
            .select(*self.by, *pair_cols)
            .filter(self.wanted)
        )

    def _lonely(self, large_lines: DataFrame, item_support: DataFrame) -> DataFrame:
        """Flag a basket's rare items that share no other large basket with another of them."""
        rare_items = item_support.filter(
            (col("count") <= RARE_ITEM_THRESHOLD) & lit(self.min_baskets > 1)
        )
        rare_lines = large_lines.join(rare_items, self.item, "left_semi").select(
            *self.basket, "item"
        )
        other_lines = rare_lines.withColumnRenamed("basket", "other")
        shared_items = rare_lines.join(other_lines, self.item).filter("basket != other")
        overlapping_baskets = (
            shared_items.groupBy(*self.basket, "other").count().filter("count > 1")
        )
        cooccurring = shared_items.join(
            overlapping_baskets, [*self.basket, "other"], "left_semi"
        )
        isolated = rare_lines.join(cooccurring, [*self.basket, "item"], "left_anti")
        return isolated.withColumn("lonely", lit(True))
