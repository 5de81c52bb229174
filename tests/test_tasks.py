"""Test that ``map_batches`` passes every row to Python workers in size-limited Arrow batches."""

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tillhouse.operators.tasks import (
    BATCH_BYTES_SETTING,
    DEFAULT_BATCH_BYTES,
    Batches,
    map_batches,
)


@pytest.mark.parametrize("own_limit", [None, 12_000_000])
def test_batch_size_uses_session_limit_or_default(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)

    def measure_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    text_df = session.range(100, 400, numPartitions=1).selectExpr(
        "repeat(id, 30000) AS text"
    )
    row_counts, byte_sizes = zip(
        *collect_sorted_rows(
            map_batches(text_df, measure_batches, "rows bigint, bytes bigint")
        )
    )
    assert sum(row_counts) == 300
    assert max(byte_sizes) == pytest.approx(own_limit or DEFAULT_BATCH_BYTES, rel=0.02)
