"""Prefix filtering to generate candidate pairs for a Jaccard similarity join across groups.

Under a global element ordering, the overlap of two sets is bounded by the shorter of their suffixes starting at the
first common element (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), so only a short
prefix of each set needs to be joined. Elements are ordered by ascending frequency, so a passage shared by a million
texts only becomes a join key when it makes up nearly all of a text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.sources.workspace import materialize


def find_candidate_pairs(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return a superset of the cross-group pairs (``one``, ``other``) with similarity of at least ``threshold``.

    ``sets_df`` must have ``node``, ``group`` and ``elements``, an array of distinct numbers. It is scanned twice.
    """
    # Required overlap as a fraction of the summed set sizes. The epsilon stops rounding from dropping borderline pairs.
    min_overlap_ratio = threshold / (1 + threshold) - 1e-9
    prefixes_df = materialize(
        _get_prefix_elements(sets_df, threshold - 1e-9), "prefixes"
    )

    # The overlap must cover a larger fraction of the smaller set, so that side can use a shorter prefix.
    index_df = prefixes_df.where(F.col("left") >= 2 * min_overlap_ratio * F.col("size"))
    min_sizes_df = materialize(
        index_df.groupBy("element").agg(F.min("size").alias("least")), "prefixes"
    )
    pruned_df = prefixes_df.join(min_sizes_df, "element").where(
        F.col("left") >= min_overlap_ratio * F.expr("size + least")
    )
    probe_df = materialize(pruned_df, "prefixes")

    matches_df = probe_df.alias("a").join(index_df.alias("b"), "element")
    return (
        matches_df.where("a.group != b.group AND (b.size, b.node) < (a.size, a.node)")
        .where(
            F.expr("least(a.left, b.left)")
            >= min_overlap_ratio * F.expr("a.size + b.size")
        )
        .selectExpr("a.node AS one", "b.node AS other")
        .distinct()
    )


def _get_prefix_elements(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return the elements whose suffix length (``left``) is at least ``threshold`` times the set size.

    Elements are ordered by ascending frequency. Those found in only one group cannot match across groups, so they
    are treated as sorting first and are omitted.
    """
    exploded_df = sets_df.select(
        "node",
        "group",
        F.size("elements").alias("size"),
        F.explode("elements").alias("element"),
    )
    frequencies_df = exploded_df.groupBy("element").agg(
        F.expr("count(*) AS holders"), F.expr("min(group) < max(group) AS shared")
    )
    shared_elements_df = materialize(
        frequencies_df.where("shared").drop("shared"), "elements"
    )
    sorted_sets_df = (
        exploded_df.join(shared_elements_df, "element")
        .groupBy("node", "group", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "element")))[
                "element"
            ].alias("elements")
        )
    )
    prefix_length = F.greatest(
        F.size("elements") - F.ceil(threshold * F.col("size")).cast("int") + 1, F.lit(0)
    )
    prefix_elements = F.posexplode(F.slice("elements", 1, prefix_length)).alias(
        "place", "element"
    )
    prefixes_df = sorted_sets_df.select(
        "node", "group", "size", F.size("elements").alias("shared"), prefix_elements
    )
    return prefixes_df.select(
        "node",
        "group",
        "size",
        "element",
        (F.col("shared") - F.col("place")).alias("left"),
    )
