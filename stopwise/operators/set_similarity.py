"""An exact set similarity join, using the prefix and positional filters of Xiao et al. (2008)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, expr, greatest, least

from stopwise.operators.joins import balanced_join, tiled_skew_join
from stopwise.operators.ordering import number_rows
from stopwise.workspace import materialize


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets `a` < `b` whose Jaccard `similarity` meets the threshold, with their `shared` count.

    `members` has columns `owner` (the set ID) and `item`. Two similar sets must share one of their rarest
    items, so only those are joined, which keeps very frequent items from generating candidate pairs. Sets
    are represented as rows throughout and are never collected into arrays.
    """

    def meets_threshold(overlap: Column, union_size: Column) -> Column:
        return overlap * threshold.denominator >= union_size * threshold.numerator

    members = materialize(members.select("owner", "item").distinct())
    set_sizes = (
        members.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    item_counts = (
        members.groupBy("item").agg(count("*").alias("holders")).filter("holders > 1")
    )
    with_counts = balanced_join(members, item_counts, ["item"]).transform(
        balanced_join, set_sizes, ["owner"]
    )
    # Ranked by descending frequency, an item's rank is an upper bound on the overlap from it and all more frequent items.
    ranked = number_rows(with_counts, ["owner"], [desc("holders"), "item"], "most")
    prefixes = materialize(ranked.filter(meets_threshold(col("most"), col("size"))))

    left, right = (
        prefixes.selectExpr(
            "item", f"owner AS {side}", f"size AS size_{side}", f"most AS most_{side}"
        )
        for side in "ab"
    )
    # The smaller set of a pair is compared with one at least as large, so a shorter prefix is sufficient.
    short_prefixes = left.filter(
        meets_threshold(col("most_a"), expr("2 * size_a - most_a"))
    )
    total = col("size_a") + col("size_b")
    max_overlap = least("most_a", "most_b")
    candidates = (
        tiled_skew_join(short_prefixes, right, ["item"])
        .filter(
            expr("size_a < size_b OR (size_a = size_b AND a < b)")
            & meets_threshold(max_overlap, total - max_overlap)
        )
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            total.alias("total"),
        )
        .distinct()
    )
    union_size = col("total") - col("shared")
    return (
        balanced_join(candidates, members.withColumnRenamed("owner", "a"), ["a"])
        .join(members.withColumnRenamed("owner", "b"), ["b", "item"])
        .groupBy("a", "b", "total")
        .agg(count("*").alias("shared"))
        .filter(meets_threshold(col("shared"), union_size))
        .select("a", "b", "shared", (col("shared") / union_size).alias("similarity"))
    )
