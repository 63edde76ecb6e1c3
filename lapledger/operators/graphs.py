"""Graph operators over group memberships, where two members are neighbours if they share a group.

A group of n members implies O(n^2) edges, so these operators never enumerate all edges of a large group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_overlap,
    coalesce,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from lapledger.operators.groups import with_group_totals
from lapledger.operators.joins import lookup_join
from lapledger.operators.pairs import generate_member_pairs
from lapledger.workspace import Folder, materialize


def connected_components(
    memberships: DataFrame, group: Sequence[str], member_col: str
) -> DataFrame:
    """Label each member with its connected ``component``.

    Each group is converted to a star graph around one member. Every iteration then contracts each node into its
    lowest neighbour under a new pseudo-random ordering. The graph shrinks by a constant fraction each time, so the
    iteration count is logarithmic in component size, regardless of diameter. See Bögeholz,
    Brand and Todor, "In-database connected component analysis" (2020).
    """
    stars = with_group_totals(memberships, group, F.min(member_col).alias("hub"))
    merges = [
        memberships.select(member_col, member_col).toDF("node", "into").distinct()
    ]
    with Folder.temporary(memberships.sparkSession) as temp_dir:
        edges = materialize(_build_distinct_edges(stars, member_col, "hub"), temp_dir)
        while not edges.isEmpty():
            merges.append(_choose_merge_targets(edges, seed=len(merges)))
            for endpoint in ("low", "high"):
                edges = lookup_join(
                    edges, merges[-1].toDF(endpoint, f"merged_{endpoint}"), endpoint
                )
            edges = materialize(
                _build_distinct_edges(edges, "merged_low", "merged_high"), temp_dir
            )
        # Compose the merges in reverse, so that each join is only as large as the graph in that iteration.
        labels = merges.pop()
        while merges:
            labels = _compose_merges(merges.pop(), labels)
        return materialize(labels.toDF(member_col, "component"))


def count_neighbours(
    memberships: DataFrame, group: Sequence[str], member_col: str, small_group: int = 32
) -> DataFrame:
    """Return each member's exact count of distinct ``neighbours``. ``memberships`` must be deduplicated.

    Small groups are self-joined. For large groups, members with the same set of large groups form an equivalence
    class, and counts are derived from the sizes of classes that share a group. Each class is identified by its
    minimum member, and classes are paired in blocks to spread the work across tasks.
    """
    sized = with_group_totals(memberships, group, count("*").alias("size"))
    sized = sized.select(
        struct(*group).alias("group"), F.col(member_col).alias("member"), "size"
    )
    is_small = F.col("size") <= small_group
    small_df = sized.filter(is_small).drop("size")
    large_df = sized.filter(~is_small).drop("size")

    member_classes = large_df.groupBy("member").agg(
        array_sort(collect_list("group")).alias("class")
    )
    classes = member_classes.groupBy("class").agg(
        F.min("member").alias("name"), count("*").alias("members")
    )
    pairs = generate_member_pairs(
        classes.select(explode("class").alias("group"), "name", "members"),
        ["group"],
        "name",
    )
    both_directions = array(
        struct("a.name", "b.members"), struct("b.name", "a.members")
    )
    adjacent_sizes = pairs.select("a", "b").distinct().select(inline(both_directions))
    degrees = (
        adjacent_sizes.union(classes.select("name", F.col("members") - 1))
        .groupBy("name")
        .agg(F.sum("members"))
    )
    degrees = classes.select("name", "class").join(
        degrees.toDF("name", "neighbours"), "name"
    )
    large_group_counts = lookup_join(member_classes, degrees, "class").select(
        "member", "neighbours"
    )

    is_self_or_counted = (F.col("member") == F.col("other")) | arrays_overlap(
        "class", "other_class"
    )
    small_group_counts = (
        small_df.join(small_df.toDF("group", "other"), "group")
        .select("member", "other")
        .distinct()
        .join(member_classes, "member", "left")
        .join(member_classes.toDF("other", "other_class"), "other", "left")
        .select("member", when(is_self_or_counted, 0).otherwise(1).alias("neighbours"))
    )
    counts = (
        small_group_counts.unionByName(large_group_counts)
        .groupBy("member")
        .agg(F.sum("neighbours"))
    )
    return counts.toDF(member_col, "neighbours")


def _build_distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = df.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return edges.filter(F.col("low") != F.col("high")).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target (``into``): whichever of itself and its neighbours has the lowest hash."""
    nodes = (
        struct(xxhash64(lit(seed), col).alias("order"), F.col(col).alias("node"))
        for col in ("low", "high")
    )
    candidates = edges.select(
        explode(array("low", "high")).alias("node"), least(*nodes).alias("choice")
    )
    return candidates.groupBy("node").agg(F.min("choice")["node"].alias("into"))


def _compose_merges(merges: DataFrame, later_merges: DataFrame) -> DataFrame:
    joined = lookup_join(merges, later_merges.toDF("into", "finally"), "into", "left")
    return joined.select("node", coalesce("finally", "into").alias("into"))
