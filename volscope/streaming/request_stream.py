"""Answer comparison requests continuously as they arrive.

The clean bars are a table. At every start the stream summarizes their returns
in blocks of days (see `volscope.operators.periods`) in a new folder under its root. So a restart
answers from the bars as they are then, and never from an index whose writing
was cut short. Every micro-batch of requests is then answered by lookups into that
index. A micro-batch writes its verdicts to its own log folder, so a replayed
batch replaces its rows and no request is answered twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from volscope.operators.requests import VERDICT_COLUMNS, normalize_requests, pair_period_frame
from volscope.operators.periods import return_blocks
from volscope.operators.returns import daily_returns
from volscope.schemas import COMPARE_REQUESTS, VERDICTS
from volscope.streaming.logs import BatchLog


class RequestStreamState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.verdicts = BatchLog(spark, f"{self.root}/verdicts", VERDICTS)

    def index(self, bars: DataFrame) -> DataFrame:
        """Write the return blocks of `bars` and read them back."""
        blocks, folder = return_blocks(daily_returns(bars)), f"{self.root}/index/{uuid.uuid4().hex}"
        blocks.write.parquet(folder)
        return self.spark.read.schema(blocks.schema).parquet(folder)

    def current_verdicts(self) -> DataFrame:
        return self.verdicts.latest_by_key(["request_id"])


def start_request_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    bars: DataFrame,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Stream request files from `landing_dir`; verdicts go to `root`."""
    state = RequestStreamState(spark, root)
    index = state.index(bars)
    src = (
        spark.readStream.schema(COMPARE_REQUESTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        norm = normalize_requests(df)
        out = pair_period_frame(norm, index).select(*VERDICT_COLUMNS)
        state.verdicts.write(out, batch_id)

    writer = src.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{state.root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), state
