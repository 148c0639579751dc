"""Refresh health metrics derived from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import seconds_between
from tillhouse.operators import running
from tillhouse.plans.run_log import BRONZE, ERROR, GOLD, SILVER, SUCCESS

_LOG_COLUMNS = ("id", "step", "status", "execution_time")


def summarize_daily_health(log: DataFrame) -> DataFrame:
    """Aggregate run counts, failures and durations per UTC day and stage.

    The log records only end times, so a duration is known only when an entry directly follows
    a successful run of the upstream stage.
    """
    end_time = F.col("execution_time")
    succeeded = F.col("status") == SUCCESS
    next_step = F.when(F.col("step") == BRONZE, SILVER).when(
        F.col("step") == SILVER, GOLD
    )
    next_step_start = F.struct(F.when(succeeded, next_step).alias("step"), end_time)
    entries = running.with_running(
        log.select(*_LOG_COLUMNS),
        ["id"],
        started=running.previous_non_null(next_step_start),
    )
    seconds = F.when(
        F.col("started.step") == F.col("step"),
        seconds_between(F.col("started.execution_time"), end_time),
    )
    return entries.groupBy(end_time.cast("date").alias("log_day"), "step").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == ERROR).alias("errors"),
        F.max(F.when(succeeded, end_time)).alias("last_success"),
        F.avg(seconds.cast("double")).alias("mean_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Return intervals between completed refreshes in which a stage failed, with the resulting mart staleness."""
    end_time = F.col("execution_time")
    failed = F.col("status") == ERROR
    completed = (F.col("step") == GOLD) & (F.col("status") == SUCCESS)
    entries = running.with_running(
        log.filter(failed | completed).select(*_LOG_COLUMNS),
        ["id"],
        fresh_since=running.previous_non_null(
            F.when(completed, F.struct("id", end_time))
        ),
    )
    intervals = entries.groupBy("fresh_since").agg(
        F.min(F.when(failed, F.struct("id", "step", end_time))).alias("first_error"),
        F.count_if(failed).alias("errors"),
        F.max(F.when(completed, end_time)).alias("recovered_at"),
    )
    stale_seconds = seconds_between(
        F.col("fresh_since.execution_time"), F.col("recovered_at")
    )
    return intervals.filter(F.col("errors") > 0).select(
        F.col("first_error.id").alias("first_error_id"),
        F.col("first_error.step").alias("failed_step"),
        F.col("first_error.execution_time").alias("started_at"),
        "errors",
        "recovered_at",
        stale_seconds.cast("double").alias("stale_seconds"),
    )
