"""Find overlapping intervals at a cost proportional to the number of pairs found."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.running import with_global_row_number
from tripstrata.sources.workspace import materialize

_POSITIONS_PER_BLOCK = 16


def find_overlapping_pairs(intervals: DataFrame) -> DataFrame:
    """Return pairs of overlapping intervals with the same owner. Intervals that only touch do not overlap.

    ``intervals`` must have non-null columns owner, id (unique), start and end, with start < end. The result has one
    row per pair: owner, earlier_id and later_id (ordered by start), and the overlap as start and end.

    All start and end events are sorted by owner and time and given a row number. The intervals that begin during a
    given interval are then exactly the start events numbered between its own start and end, and every event in that
    range belongs to an overlapping interval. Joining on small blocks of row numbers therefore avoids a per-owner
    cross join, regardless of owner skew or interval length.
    """
    events = intervals.select(
        "owner",
        "id",
        "end",
        F.expr(
            "inline(array(struct(start AS time, true AS opens), struct(end AS time, false AS opens)))"
        ),
    )
    numbered_events = with_global_row_number(events, ["owner", "time", "opens", "id"])

    row_ranges = (
        numbered_events.groupBy(
            F.col("id").alias("earlier_id"), F.col("end").alias("earlier_end")
        )
        .agg(
            F.expr("min(place) + 1 AS first_place"),
            F.expr("max(place) - 1 AS last_place"),
        )
        .where("first_place <= last_place")
    )
    blocks = F.expr(
        f"explode(sequence(first_place DIV {_POSITIONS_PER_BLOCK}, last_place DIV {_POSITIONS_PER_BLOCK}))"
    )
    ranges_by_block = broadcast_if_small(
        materialize(row_ranges.withColumn("block", blocks), "stretches")
    )
    start_events = numbered_events.where("opens").withColumn(
        "block", F.expr(f"place DIV {_POSITIONS_PER_BLOCK}")
    )
    pairs = start_events.join(ranges_by_block, "block").where(
        "place BETWEEN first_place AND last_place"
    )
    return pairs.selectExpr(
        "owner",
        "earlier_id",
        "id AS later_id",
        "time AS start",
        "least(end, earlier_end) AS end",
    )
