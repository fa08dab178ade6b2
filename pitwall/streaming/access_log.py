"""Access-log events as a streaming sink.

Events (login, action, optional timestamp) arrive as a stream; each
micro-batch is validated against the account table and appended to the log,
rejected events to a side table with their reason.  Per-batch folders
(`epoch=<batch id>`, overwrite) keep a replayed batch from appending twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.accounts import validate_access_events


def start_access_log(events: DataFrame, accounts: DataFrame, log_path: str, rejected_path: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def append(batch: DataFrame, batch_id: int) -> None:
        ok, bad = validate_access_events(batch, accounts)
        ok.write.mode("overwrite").parquet(os.path.join(log_path, f"epoch={batch_id}"))
        bad.write.mode("overwrite").parquet(os.path.join(rejected_path, f"epoch={batch_id}"))

    w = events.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
