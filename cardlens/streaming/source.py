"""Streaming source of payment records and the run helpers of the streaming jobs.

Records arrive as Parquet files in a folder (or any path glob); the stream is
read with the declared raw schema. Each job runs with an ``availableNow``
trigger: it processes everything that has arrived, in as many micro-batches
as the source limits allow, and stops. Progress lives in the job's checkpoint
folder, so running the job again later continues exactly where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens import schemas
from cardlens.sources.tables import table_path

# Midnight of 1970-01-01 as a naive timestamp, the origin of event-time instants.
_EPOCH = "1970-01-01 00:00:00"


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw payment records arriving under ``source``, with the declared raw schema."""
    reader = spark.readStream.schema(schemas.RAW_PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_stream_source(data_dir: str, name: str = "card_payments") -> str:
    """Path glob that streams a stored table's files in storage order."""
    return table_path(data_dir, name) + "*"


def event_time(ts: str) -> F.Column:
    """An event-time instant whose UTC clock reading equals the naive timestamp ``ts``.

    Watermarks and time windows need instants; deriving them this way keeps
    day windows on calendar days of the naive time in any session time zone.
    """
    seconds = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))
    return F.timestamp_seconds(seconds)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
) -> None:
    """Process everything that has arrived, then stop.

    With ``batch`` each micro-batch goes to that function (which must be
    idempotent per batch id); with ``sink_path`` rows are appended to a Parquet
    table through Spark's exactly-once file sink.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()
