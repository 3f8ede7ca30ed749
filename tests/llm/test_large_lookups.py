"""On a large corpus, lookup tables are too big to broadcast. This may change query plans but must not change results."""

import pytest

import corpus_pipeline
from tests.support import collect_sorted_rows
from tripstrata.llm import queries
from tripstrata.operators import frames
from tripstrata.session import session_settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 5,
}


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.secrets_report,
        queries.page_main_texts,
        queries.nearest_embeddings,
        queries.near_duplicate_embeddings,
    ],
)
def test_shuffle_joins_match_broadcast_joins(spark, data_root, monkeypatch, query):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(query(spark, data_dir))
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(query(spark, data_dir)) == expected != []
