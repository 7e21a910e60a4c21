"""How streaming queries keep their state."""

import datetime as dt
import os

from barsmith.session import state_partitions
from barsmith.streaming.bars import start_resample


def test_state_has_few_partitions(spark, tmp_path):
    """A session with a large shuffle does not give a stream many small state files."""
    at = dt.datetime(2024, 1, 2, 15, 0)
    bars = spark.createDataFrame([("A", at, 1.0, 2.0, 0.5, 1.5, 10.0)],
                                 "ticker string, ts timestamp, open double, high double, low double, close double, volume double")
    bars.write.parquet(f"{tmp_path}/bars")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stream = spark.readStream.schema(bars.schema).parquet(f"{tmp_path}/bars")
        with state_partitions(spark):
            query = start_resample(stream, f"{tmp_path}/five", f"{tmp_path}/progress")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = [name for name in os.listdir(f"{tmp_path}/progress/state/0") if name.isdigit()]
    assert len(kept) == min(40, spark.sparkContext.defaultParallelism)
