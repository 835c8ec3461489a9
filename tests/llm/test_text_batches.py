"""How texts reach the Python workers, and what they keep between tasks."""

from __future__ import annotations

import pyarrow as pa

from vaultcast.llm.text_arrays import BATCH_BYTES, map_texts


def test_long_texts_come_a_few_megabytes_at_a_time(spark):
    documents = spark.range(0, 40, 1, 1).selectExpr("id doc_id", "repeat('word ', 200000) text")
    size_of_batch = lambda texts: [pa.array([texts.buffers()[-1].size] * len(texts), pa.int64())]
    sizes = [row.size for row in map_texts(documents, size_of_batch, "size long").select("size").collect()]
    assert len(sizes) == 40 and max(sizes) < 2 * BATCH_BYTES
