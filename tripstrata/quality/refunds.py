"""Matching of refunds to their original charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import seconds_between
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.records import RECENCY_COLUMNS, deduplicate_records
from tripstrata.operators.running import with_row_number
from tripstrata.sources.workspace import materialize

_PAYMENT_KEYS = ["cab_id", "pickup_at", "amount"]


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return one row per refund with its matching charge (same cab, pickup time and amount), if any.

    Within each payment key, refunds and charges are numbered separately in arrival order and joined on that row
    number. Each charge therefore matches at most once, and keys with many records cause no join fan-out.
    """
    payments = trips.withColumn("amount", F.abs("total_amount"))
    refunds = materialize(
        deduplicate_records(
            payments.where("total_amount < 0"), *_PAYMENT_KEYS, "received_at"
        ),
        "refunds",
    )
    # Few charges are refunded, so filter out the rest with a semi join before the first shuffle.
    candidate_charges = payments.where("total_amount > 0").join(
        broadcast_if_small(refunds.select(_PAYMENT_KEYS)), _PAYMENT_KEYS, "semi"
    )
    charges = deduplicate_records(candidate_charges, *_PAYMENT_KEYS, "received_at")

    transactions = refunds.withColumn("is_refund", F.lit(True)).unionByName(
        charges.withColumn("is_refund", F.lit(False))
    )
    numbered_transactions = with_row_number(
        transactions, [*_PAYMENT_KEYS, "is_refund"], RECENCY_COLUMNS, "turn"
    )
    numbered_charges = numbered_transactions.where("NOT is_refund").selectExpr(
        *_PAYMENT_KEYS,
        "turn",
        "record_id AS charge_record_id",
        "received_at AS charged_at"
    )
    return (
        numbered_transactions.where("is_refund")
        .join(numbered_charges, [*_PAYMENT_KEYS, "turn"], "left")
        .select(
            F.col("record_id").alias("refund_record_id"),
            "cab_id",
            F.negative("amount").alias("refund_amount"),
            "charge_record_id",
            seconds_between("charged_at", "received_at").alias("wait_seconds"),
        )
    )
