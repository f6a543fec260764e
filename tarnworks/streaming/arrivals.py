"""Stream files from a landing folder and apply each micro-batch to a versioned table exactly once."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnworks.sources.csv_files import CsvReader
from tarnworks.sources.large_csv import FILE
from tarnworks.storage import Folder, escape_glob
from tarnworks.tables.versioned import VersionedTable

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Callback that takes a micro-batch and the stream position that must be committed with it.
ApplyBatch = Callable[[DataFrame, Mapping[str, str]], object]


@dataclass(frozen=True)
class Arrivals:
    """A streaming DataFrame paired with a function that converts each micro-batch into a job's input rows."""

    stream: DataFrame
    load: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Arrivals":
        """Return a copy that applies ``transform`` to each micro-batch after loading it."""
        return Arrivals(self.stream, lambda batch_df: transform(self.load(batch_df)))


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "csv",
    files_per_batch: int | None = None,
    reader: CsvReader = CsvReader(),
) -> Arrivals:
    """Read the files under a landing folder as a stream with an explicit schema.

    ``files_per_batch`` splits a large backlog into several commits; the whole backlog is still processed. For CSV,
    the stream contains only file paths and ``reader`` loads each micro-batch, so parsing matches batch jobs exactly.
    """
    # By default, Spark ignores late files whose modification time is a week older than that of the newest file.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    if file_format != "csv":
        return Arrivals(spark.readStream.load(folder, file_format, schema, **options))
    typed_reader = replace(reader, schema=StructType.fromDDL(schema))

    def load_csv(files_df: DataFrame) -> DataFrame:
        return typed_reader.read(
            spark, [escape_glob(file.path) for file in files_df.collect()]
        ).drop(FILE)

    return Arrivals(
        spark.readStream.load(
            folder, "binaryFile", _BINARY_FILE_SCHEMA, **options
        ).select("path"),
        load_csv,
    )


def process_available_batches(
    input_stream: Arrivals,
    checkpoint: str,
    table: VersionedTable,
    apply_batch: ApplyBatch,
) -> None:
    """Apply all data available since the last checkpoint to a table, then stop.

    Spark replays a micro-batch if the job fails before checkpointing it. The batch ID is committed with
    the rows, so batches already applied to the table are detected and skipped.
    """

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(Folder(table.spark, checkpoint).read_text("metadata"))[
            "id"
        ]
        source = f"stream:{stream_id}"
        last_batch_id = table.input_position(source)
        if last_batch_id is not None and batch_id <= int(last_batch_id):
            log.info("Skipping replayed batch %d of %s", batch_id, table.path)
        else:
            apply_batch(input_stream.load(batch_df), {source: str(batch_id)})

    writer = input_stream.stream.writeStream.foreachBatch(apply_idempotently).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
