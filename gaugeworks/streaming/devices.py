"""Fleet-wide alerts from network device logs and polled metrics."""

from pyspark.sql import DataFrame

from gaugeworks.operators.alerts import pattern_alerts, threshold_alerts
from gaugeworks.streaming.sinks import StreamJob, unchanged


def syslog_alerts(logs: DataFrame, folder: str) -> StreamJob:
    """Append to ``alerts`` whenever a log line reports an interface going down."""
    return StreamJob(pattern_alerts(logs), folder, {"alerts": unchanged})


def processor_alerts(
    polls: DataFrame, folder: str, lateness: str | None = None
) -> StreamJob:
    """Upsert overloaded intervals into ``alerts``. A late-arriving poll can raise or deactivate an alert."""
    alerts = threshold_alerts(polls, lateness=lateness)
    return StreamJob(
        alerts, folder, {"alerts": unchanged}, keys=["device_id", "interval_start"]
    )
