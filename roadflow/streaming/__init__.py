"""Structured Streaming jobs: windowed KPI streams, landing, de-duplication and live gauges."""
