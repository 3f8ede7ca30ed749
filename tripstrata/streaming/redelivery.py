"""Streaming deduplication of redelivered trip records."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstrata.streaming.settings import StreamSettings


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by record_id with no watermark. The state store holds every ID seen and no other columns.

    Unlike a batch query, a streaming query does no partial aggregation before the shuffle. Each task therefore
    deduplicates its Arrow batches first, so that a heavily duplicated record does not skew one state partition.
    Only the IDs are sent to the Python worker.
    """
    is_first_in_batch_udf = F.arrow_udf(
        _is_first_in_batch, "boolean"
    ).asNondeterministic()
    return records.where(is_first_in_batch_udf("record_id")).dropDuplicates(
        ["record_id"]
    )


def start_deduplication(
    records: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate the ``records`` stream and append it to the ``target`` dataset."""
    return settings.start(
        records.sparkSession, deduplicate_records(records).writeStream, parquet=target
    )


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    _, first_indices = np.unique(ids.to_numpy(), return_index=True)
    return pa.array(np.bincount(first_indices, minlength=len(ids)) > 0)
