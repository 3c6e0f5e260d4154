import pyarrow as pa
from pyspark.sql import functions as F

from corpusflow.storage import BATCH_BYTES, small_batches


def test_large_values_reach_python_a_few_at_a_time(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    pages = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("page"))
    with small_batches(spark):
        found = pages.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 40
    assert max(r["bytes"] for r in found) <= BATCH_BYTES + (2 << 20)
    assert spark.conf.get(name) == before
