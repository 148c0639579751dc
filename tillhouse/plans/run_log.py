"""Pipeline run log: one row per finished refresh stage, whether it succeeded or failed."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import functions as F

from tillhouse.storage import Lake, Table
from tillhouse.storage.incremental import IdWatermark, get_id_watermark

BRONZE = "pipeline_bronze"
SILVER = "pipeline_silver"
GOLD = "pipeline_gold"
SUCCESS, ERROR = "SUCCESS", "ERROR"

SCHEMA = "id bigint, step string, status string, message string, execution_time timestamp_ntz, rows_written bigint"


@dataclass(frozen=True)
class StageOutcome:
    """Result of a stage: the number of rows written, or the error from its last attempt."""

    step: str
    rows_written: int | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        return SUCCESS if self.error is None else ERROR

    @property
    def message(self) -> str:
        if self.error is None:
            return f"{self.step} wrote {self.rows_written} rows"
        return f"{self.step} failed: {type(self.error).__name__}: {self.error}"


def table(lake: Lake) -> Table:
    return lake.table("log", "runs")


def log_outcome(lake: Lake, outcome: StageOutcome) -> None:
    """Append a log entry with the next ID and the current UTC time."""
    log_table = table(lake)
    log_table.create(SCHEMA)
    last_id, version = get_id_watermark(log_table, "id")
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    entry_df = lake.spark.range(1, numPartitions=1).select(
        F.lit(last_id + 1).cast("long").alias("id"),
        F.lit(outcome.step).alias("step"),
        F.lit(outcome.status).alias("status"),
        F.lit(outcome.message).alias("message"),
        F.lit(now).cast("timestamp_ntz").alias("execution_time"),
        F.lit(outcome.rows_written).cast("long").alias("rows_written"),
    )
    log_table.append(entry_df, IdWatermark(last_id + 1, version + 1)._asdict())
