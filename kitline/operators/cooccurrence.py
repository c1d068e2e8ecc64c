"""Exact top-N item co-occurrence counts that avoid enumerating all item pairs in large baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from kitline.functions.numbers import ColumnOrName, coalesce_zero
from kitline.operators.frames import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from kitline.operators.joins import skew_safe_join

# Maximum size ratio between the largest and smallest basket in a tier.
_TIER_RATIO = 4.0


def top_cooccurring_items(
    rows: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    top_n: int,
    small_basket: int = 256,
) -> DataFrame:
    """Return up to ``top_n`` partners per item, ranked by ``shared`` basket count descending, then by name.

    The columns are ``item``, ``partner``, ``shared``, ``rank`` and ``baskets`` (the item's total basket count).

    Baskets of up to ``small_basket`` items are counted directly, at a bounded cost per row. Larger ones are
    processed in tiers of similar size (see :func:`_add_tier`). The threshold only chooses between two exact methods
    and never changes the result.
    """
    # Defer deduplication: its shuffle would scatter each basket's rows, which are usually adjacent in the input.
    basket_items = materialize(rows.select(*basket_keys, col(item_col).alias("item")))
    large_baskets = _find_large_baskets(basket_items, basket_keys, small_basket)
    if large_baskets.count:
        # Recheck after deduplicating, as some baskets may exceed the threshold only because of duplicates.
        deduplicated = materialize(
            skew_safe_join(
                basket_items, large_baskets.for_join(), basket_keys, "left_semi"
            ).distinct()
        )
        large_baskets = _find_large_baskets(deduplicated, basket_keys, small_basket)
    if not large_baskets.count:
        return _rank_partners(_count_small_baskets(basket_items, basket_keys), top_n)

    tiered_items = skew_safe_join(
        deduplicated, large_baskets.for_join(), basket_keys, "inner"
    )
    small_counts = materialize(
        _count_small_baskets(
            skew_safe_join(
                basket_items, large_baskets.for_join(), basket_keys, "left_anti"
            ),
            basket_keys,
        )
    )

    item_counts = (
        small_counts.where("item = partner")
        .select("item", "shared")
        .union(tiered_items.select("item", lit(1)))
    )
    totals = item_counts.groupBy("item").agg(F.sum("shared").alias("baskets"))
    pairs = small_counts.where("item != partner")
    bounds = materialize(
        _with_pruning_thresholds(totals, pairs, tiered_items, basket_keys, top_n)
    )
    for tier in large_baskets.rows.agg(sort_array(collect_set("tier"))).first()[0]:
        pairs = _add_tier(
            pairs,
            tiered_items.where(col("tier") >= tier),
            bounds,
            basket_keys,
            tier,
            top_n,
        )
    return _rank_partners(
        pairs.union(bounds.select("item", col("item").alias("partner"), "baskets")),
        top_n,
    )


def _find_large_baskets(
    rows: DataFrame, basket_keys: Sequence[str], small_basket: int
) -> MaterializedFrame:
    """Return the baskets with more than ``small_basket`` rows, each with its size ``tier``."""
    tier = ceil(log(_TIER_RATIO, "count")).alias("tier")
    return materialize_with_stats(
        rows.groupBy(*basket_keys)
        .count()
        .where(col("count") > small_basket)
        .select(*basket_keys, tier)
    )


def _count_small_baskets(rows: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    """Count shared baskets per item pair, exploding each distinct item set only once.

    The result includes self-pairs, which give the number of baskets containing each item.
    """
    baskets = rows.groupBy(*basket_keys).agg(
        sort_array(collect_set("item")).alias("items")
    )
    return (
        baskets.groupBy("items")
        .agg(count("*").alias("copies"))
        .select("copies", "items", explode("items").alias("low"))
        .select("copies", "low", explode("items").alias("high"))
        .where("low <= high")
        .groupBy("low", "high")
        .agg(F.sum("copies").alias("shared"))
        .selectExpr(
            "stack(2, low, high, nullif(high, low), low) AS (item, partner)", "shared"
        )
        .where(isnotnull("item"))
    )


def _rank_partners(pairs: DataFrame, top_n: int) -> DataFrame:
    """Keep and ``rank`` each item's top partners. The self-pair sorts first and supplies the ``baskets`` count."""
    ranked = _top_n_per_group(
        pairs,
        ["item"],
        [col("item") != col("partner"), desc("shared"), "partner"],
        top_n + 1,
    )
    basket_count = F.max("shared").over(Window.partitionBy("item"))
    return ranked.withColumns({"rank": col("rank") - 1, "baskets": basket_count}).where(
        "rank > 0"
    )


def _with_pruning_thresholds(
    totals: DataFrame,
    pairs: DataFrame,
    tiered_items: DataFrame,
    basket_keys: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Add each item's pruning threshold ``bar``, a lower bound on the shared count of its ``top_n`` partners.

    The bound uses the small-basket ``pairs`` and each item's co-occurrences with the most frequent items of each
    large basket. A partner whose total basket count is below the threshold cannot reach the top N.
    """
    frequent_items = _top_n_per_group(
        skew_safe_join(tiered_items, totals, ["item"]),
        basket_keys,
        [desc("baskets"), "item"],
        top_n + 1,
    )
    frequent_pairs = skew_safe_join(
        tiered_items,
        frequent_items.select(*basket_keys, col("item").alias("partner")),
        basket_keys,
    ).where("item != partner")
    grouped_pairs = pairs.union(
        frequent_pairs.select("item", "partner", lit(1))
    ).groupBy("item", "partner")
    top_pairs = _top_n_per_group(
        grouped_pairs.agg(F.sum("shared").alias("bar")), ["item"], [desc("bar")], top_n
    )
    return totals.join(
        top_pairs.where(col("rank") == top_n).select("item", "bar"), "item", "left"
    ).fillna({"bar": 0})


def _add_tier(
    pairs: DataFrame,
    tiered_items: DataFrame,
    bounds: DataFrame,
    basket_keys: Sequence[str],
    tier: int,
    top_n: int,
) -> DataFrame:
    """Add one tier's baskets to the counts in ``pairs``, along with any new pairs that could reach the top N.

    Items that occur in the same baskets, across this tier and all larger ones, form an equivalence class. Shared
    baskets are counted between classes, so a basket containing every item yields one class rather than a quadratic
    number of pairs. Partners first seen in this tier stay tied within their class, so only the first few by name
    can rank. ``top_n + 1`` are kept because an item is not its own partner. Each class pair is counted once, and
    only if an item in one class could reach the pruning threshold of an item in the other.
    """
    # Identify each item's basket set by a 128-bit digest, as the set is too large to collect for frequent items.
    digest = struct(
        *[
            bit_xor(xxhash64(lit(half), *basket_keys)).alias(half)
            for half in ("low", "high")
        ]
    )
    item_classes = materialize(
        tiered_items.groupBy("item").agg(digest.alias("item_class"))
    )
    partner_classes = item_classes.toDF("partner", "partner_class")

    class_bounds = (
        item_classes.join(bounds, "item")
        .groupBy("item_class")
        .agg(F.max("baskets"), F.min("bar"))
    )
    basket_classes = (
        skew_safe_join(tiered_items.where(col("tier") == tier), item_classes, ["item"])
        .select(*basket_keys, "item_class")
        .distinct()
    )
    basket_classes = skew_safe_join(basket_classes, class_bounds, ["item_class"]).toDF(
        *basket_keys, "item_class", "baskets", "bar"
    )
    partner_side = basket_classes.toDF(
        *basket_keys, "partner_class", "partner_baskets", "partner_bar"
    )
    class_pairs = skew_safe_join(
        basket_classes, partner_side, basket_keys, "inner"
    ).where("item_class <= partner_class")
    eligible_pairs = class_pairs.where(
        "partner_baskets >= bar OR baskets >= partner_bar"
    )
    tier_counts = materialize(
        eligible_pairs.groupBy("item_class", "partner_class").agg(
            count("*").alias("in_tier")
        )
    )
    reversed_counts = tier_counts.where("item_class != partner_class").select(
        "partner_class", "item_class", "in_tier"
    )
    symmetric_counts = tier_counts.union(reversed_counts)

    pairs_with_classes = skew_safe_join(
        skew_safe_join(pairs, item_classes, ["item"]), partner_classes, ["partner"]
    )
    existing_pairs = skew_safe_join(
        pairs_with_classes, symmetric_counts, ["item_class", "partner_class"]
    )
    updated_pairs = existing_pairs.select(
        "item", "partner", (col("shared") + coalesce_zero("in_tier")).alias("shared")
    )

    top_partners = _top_n_per_group(
        partner_classes, ["partner_class"], ["partner"], top_n + 1
    )
    class_candidates = skew_safe_join(
        symmetric_counts, top_partners, ["partner_class"], "inner"
    )
    candidate_pairs = skew_safe_join(
        item_classes, class_candidates, ["item_class"], "inner"
    ).where("item != partner")

    all_pairs = updated_pairs.union(
        candidate_pairs.select("item", "partner", "in_tier")
    )
    return all_pairs.groupBy("item", "partner").agg(F.max("shared").alias("shared"))


def _top_n_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    top_n: int,
) -> DataFrame:
    """Keep and ``rank`` the first ``top_n`` rows per group. Spark applies the limit before and after the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(col("rank") <= top_n)
