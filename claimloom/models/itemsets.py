"""Exact frequent itemset mining with no limit on itemset size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from claimloom.operators.skew import join_lookup
from claimloom.sources.frames import union_by_name
from claimloom.sources.scratch import materialize, materialize_with_count


def find_frequent_itemsets(owner_items: DataFrame, min_support: int) -> DataFrame:
    """Return sorted ``items`` and ``n_owners`` for each itemset with at least ``min_support`` owners.

    ``owner_items`` has one row per ``owner`` and ``item``. Infrequent items are pruned before
    baskets are built, which bounds the basket size of a skewed, catch-all owner key.

    Itemsets grow by one item per pass: each frequent itemset in a basket is extended with each
    later item in that basket. Only itemsets that occur are counted, and each level is materialized.
    Baskets are sorted by ascending support, so the common items found in most itemsets have few
    extensions.
    """

    def materialize_frequent(counts: DataFrame) -> tuple[DataFrame, int]:
        frequent = counts.filter(f"n_owners >= {min_support}")
        return materialize_with_count(
            frequent.withColumn("id", monotonically_increasing_id()), "sets"
        )

    n_owners = count("*").alias("n_owners")
    singletons, n_frequent = materialize_frequent(
        owner_items.groupBy("item").agg(n_owners, array("item").alias("items"))
    )
    baskets = (
        join_lookup(owner_items, singletons, "item")
        .groupBy("owner")
        .agg(expr("sort_array(collect_list((n_owners, id))).id as basket"))
    )
    occurrences = materialize(baskets, "baskets").selectExpr(
        "basket", "posexplode(basket) as (last, id)"
    )
    item_lookup = singletons.selectExpr("id as added", "item")
    levels = [singletons]
    while n_frequent:
        extensions = (
            occurrences.filter("last + 1 < size(basket)")
            .selectExpr(
                "basket", "id", "explode(sequence(last + 1, size(basket) - 1)) as next"
            )
            .selectExpr("basket", "next as last", "id as stem", "basket[next] as added")
        )
        counts = extensions.groupBy("stem", "added").agg(n_owners)
        prefixes = levels[-1].selectExpr("id as stem", "items")
        candidates = join_lookup(
            join_lookup(counts, prefixes, "stem"), item_lookup, "added"
        )
        level, n_frequent = materialize_frequent(
            candidates.withColumn("items", array_append("items", col("item")))
        )
        occurrences = join_lookup(
            extensions, level.select("stem", "added", "id"), ["stem", "added"]
        )
        levels.append(level)
    return union_by_name(levels).selectExpr("sort_array(items) as items", "n_owners")
