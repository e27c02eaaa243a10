"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from rowtide.llm.workers import BATCH_BYTES, prepare_workers


def test_batches_of_long_texts_are_bounded_in_bytes(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    prepare_workers(spark)
    df = spark.range(100, 200, numPartitions=1).select(F.repeat("id", 100_000))
    assert (
        max(df.mapInArrow(get_batch_sizes, "size long").collect())["size"]
        < 2 * BATCH_BYTES
    )
