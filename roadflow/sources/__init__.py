"""Readers and writers: landed tables, topic messages, raw zone and KPI sinks."""
