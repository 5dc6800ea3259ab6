"""Write streams to the lake with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from celltide.errors import ConfigError
from celltide.plans.scratch import scratch_scope
from celltide.sources import files
from celltide.sources.lake import Lake, Release


def _get_checkpoint_path(lake: Lake, name: str) -> str:
    return f"{lake.zones['logs']}/checkpoints/{name}"


def start_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, triggering every `interval`, or with `availableNow` if it is unset.

    The checkpoint is stored in the lake, alongside the tables whose progress it tracks.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", _get_checkpoint_path(lake, name)
    )
    return writer.trigger(**trigger).start()


def publish_batches(
    lake: Lake,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[Release, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Apply each micro-batch in its own release.

    Spark may replay the last batch after a restart. The batch ID is committed together with the batch's changes,
    so a replay is detected and skipped.
    """
    batch_id_key = f"{name}_batch"
    if batch_id_key in lake.snapshot().marks and not files.exists(
        lake.spark, _get_checkpoint_path(lake, name)
    ):
        raise ConfigError(
            f"The checkpoint of stream {name} is gone; starting afresh would lose or double rows"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with lake.release() as release:
            if batch_id > release.marks.get(batch_id_key, -1):
                apply_batch(release, batch_df)
                release.marks[batch_id_key] = batch_id
            else:
                # Force evaluation: a stateful stream only commits its state when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    return start_stream(lake, name, stream, process_batch, interval)
