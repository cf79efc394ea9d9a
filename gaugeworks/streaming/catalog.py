"""Registry of streaming jobs that depend only on their input, each paired with the standard table it reads."""

from gaugeworks.streaming import devices, faults, flows, overload, tools

STREAMS = {
    "flow-validation": ("flow_records", flows.flow_validation),
    "flow-quality-monitor": ("flow_records", flows.flow_quality_monitor),
    "syslog-alerts": ("device_logs", devices.syslog_alerts),
    "processor-alerts": ("device_polls", devices.processor_alerts),
    "overload-episodes": ("device_polls", overload.overload_episodes),
    "tool-wear": ("milling_runs", tools.tool_wear),
    "signal-features": ("signal_files", tools.signal_features),
    "tool-replacements": ("rul_forecasts", tools.tool_replacements),
    "fault-metrics": ("fault_scores", faults.fault_metrics),
}
