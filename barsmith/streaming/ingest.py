"""Continuous import of arriving daily bar files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsmith.sources.bars import RAW_CSV_SCHEMA, to_stored, write_bars


def ingest_bar_files(spark: SparkSession, root: str, table_path: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream every new ``*.csv``/``*.csv.gz`` below ``root`` into the bar
    table that :func:`~barsmith.sources.bars.read_bar_table` reads.

    The file source records processed files in the checkpoint, and each batch
    is one part of the table, named after the stream and the batch, so a
    restart neither skips nor repeats a file.  Rows are stored exactly as
    delivered (no dedupe); a malformed row ends the stream.
    """
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]

    def write(batch, batch_id):
        write_bars(batch, table_path, part=f"{stream}-{batch_id}")

    reader = (spark.readStream.schema(RAW_CSV_SCHEMA).option("header", True)
              .option("nanValue", "NaN").option("mode", "FAILFAST")
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv*"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(root)
    w = to_stored(raw).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()
