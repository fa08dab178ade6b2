"""Registration of driver upload files as they arrive.

Upload files arrive whole and in increasing batch_id order.  Every
micro-batch goes through the batch job's registration, against the loaded
drivers plus everyone registered from earlier files.  Registered files are
skipped, so a replayed batch adds nothing twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.model import Model
from pitwall.plans.registration import register_uploads, registered
from pitwall.plans.uploads import DECISION_COLUMNS


def start_upload_stream(m: Model, stream: DataFrame, out_path: str, checkpoint: str,
                        as_of: date | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the registration tables under `out_path` in step with the arriving files."""
    def register(batch: DataFrame, batch_id: int) -> None:
        register_uploads(m, out_path, as_of, uploads=batch)

    w = stream.writeStream.foreachBatch(register).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_decisions(m: Model, out_path: str) -> DataFrame:
    """Every upload row registered so far: inserted, or rejected with its first failing reason."""
    return registered(m.spark, out_path, "decisions").select(*DECISION_COLUMNS)
