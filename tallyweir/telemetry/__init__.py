"""Thermistor telemetry: from raw resistance readings to alerts and per-minute reports."""
