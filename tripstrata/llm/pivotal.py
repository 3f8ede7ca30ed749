"""Dependent rounding by the pivotal method (Deville and Tillé, 1998), for items of unequal size.

An item with size s and inclusion probability p has mass p * s. Each step pairs two items and randomly assigns one
of them as much of their combined mass as its size allows. At least one item ends up selected (mass s) or rejected
(mass 0), and the other carries the residual mass forward. Inclusion probabilities and total mass are preserved.

The steps run as a tree reduction over blocks. Each block passes its one undecided item to the next level, so no
task holds more than one block of a group. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.sampling import hash_uniform
from tripstrata.operators.frames import union_all
from tripstrata.sources.workspace import materialize


def pivotal_sample(
    items_df: DataFrame, max_group_items: int, fan_in: int = 128
) -> DataFrame:
    """Return the ``group`` and ``ticket`` of each sampled item.

    ``items_df`` must have ``group``; ``ticket``, a hash that identifies the item within its group and seeds its
    random draws; a positive ``size``; ``mass``; and ``group_items``, an upper bound on the group's item count that
    must not exceed ``max_group_items``. The last undecided item in each group is rounded to the nearer of 0 and its
    size, so the total sampled size differs from the group's mass by at most half the size of one item.
    """
    if fan_in < 2:
        raise ValueError("A block must take at least two items")
    block_id = F.pmod("ticket", F.ceil(F.col("group_items") / fan_in))
    undecided_df = items_df.select(
        "group", block_id.alias("block"), "ticket", "size", "mass"
    )
    selected_dfs, level = [], 0
    while fan_in**level < max_group_items:
        reduced_df = materialize(_reduce_blocks(undecided_df, level), "duels")
        selected_dfs.append(
            reduced_df.select("group", F.explode("full").alias("ticket"))
        )
        undecided_df = reduced_df.withColumn(
            "block", F.floor(F.col("block") / fan_in)
        ).drop("full")
        level += 1
    return union_all(
        [
            *selected_dfs,
            undecided_df.where("2 * mass >= size").select("group", "ticket"),
        ]
    )


def _reduce_blocks(items_df: DataFrame, level: int) -> DataFrame:
    """Reduce each block to one undecided item, with the tickets of the selected items in ``full``."""
    # Sort by descending size so that similar sizes are paired and the undecided item tends to be small.
    sorted_items = F.sort_array(
        F.collect_list(F.struct("size", "ticket", "mass")), asc=False
    )
    blocks_df = items_df.groupBy("group", "block").agg(sorted_items.alias("line"))
    first_item = F.col("line")[0]
    final_state = F.aggregate(
        F.slice("line", 2, F.size("line")),
        _build_item_state(
            first_item, first_item["mass"], F.array().cast("array<bigint>")
        ),
        lambda acc, item: _pivotal_step(
            acc, item, hash_uniform(item["ticket"], F.lit(level))
        ),
    )
    return blocks_df.select("group", "block", F.inline(F.array(final_state)))


def _pivotal_step(state: Column, item: Column, random_value: Column) -> Column:
    total_mass = state["mass"] + item["mass"]

    def allocate_mass(recipient: Column, donor: Column) -> Column:
        residual_state = _build_item_state(
            donor,
            total_mass - recipient["size"],
            F.array_append(state["full"], recipient["ticket"]),
        )
        return F.when(total_mass >= recipient["size"], residual_state).otherwise(
            _build_item_state(recipient, total_mass, state["full"])
        )

    max_mass = F.least(total_mass, state["size"])
    min_mass = F.greatest(total_mass - item["size"], F.lit(0.0))
    state_is_recipient = random_value * (max_mass - min_mass) < state["mass"] - min_mass
    return F.when(state_is_recipient, allocate_mass(state, item)).otherwise(
        allocate_mass(item, state)
    )


def _build_item_state(item: Column, mass: Column, selected_ids: Column) -> Column:
    return F.struct(
        item["size"].alias("size"),
        item["ticket"].alias("ticket"),
        mass.alias("mass"),
        selected_ids.alias("full"),
    )
