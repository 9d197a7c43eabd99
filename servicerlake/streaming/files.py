"""Raw landed files decoded into the cell grid as they arrive.

The ``binaryFile`` streaming source lists new files under a landing folder;
each micro-batch decodes its files on the executors (CSV, ZIP members, XLSX
worksheets) and writes grid rows and decode failures under the batch's epoch.
The checkpoint records which files were taken, so a restart neither skips
nor repeats a file, and a replayed epoch overwrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from servicerlake.shipping import ship_package
from servicerlake.sources.files import GRID_SCHEMA, _decode_batches, name_below
from servicerlake.streaming.common import write_epoch

BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()), StructField("modificationTime", TimestampType()),
    StructField("length", LongType()), StructField("content", BinaryType()),
])


def start_landing_stream(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                         glob: str | None = None, max_files: int | None = None, available_now: bool = True):
    """Decode files arriving under ``landing_root`` into ``out_root/grid`` and ``out_root/failures``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(landing_root)
    root = landing_root if "://" in landing_root else os.path.abspath(landing_root)

    def process(batch: DataFrame, epoch: int) -> None:
        decoded = batch.select(name_below(root, F.col("path")).alias("object_name"), "content").mapInPandas(_decode_batches, GRID_SCHEMA)
        write_epoch(decoded.where(F.col("error").isNull()).drop("error"), os.path.join(out_root, "grid"), epoch)
        write_epoch(decoded.where(F.col("error").isNotNull()).select("object_name", "error"),
                    os.path.join(out_root, "failures"), epoch)

    ship_package(spark)
    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
