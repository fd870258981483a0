"""roadflow: road-sensor traffic analytics on Spark.

Readings from road sensors travel as JSON messages, land in a raw file zone,
and feed event-time windowed KPIs (vehicles per zone, speed per road,
congestion per zone). Gauges scraped from the KPI exporters feed dashboard
tables. Every job is a DataFrame or Structured Streaming plan, so the same
definitions serve live streams and historical backfills.

Layout:
  sources/    readers and writers: tables, topic messages, raw zone, KPI sinks
  functions/  column expressions: UTC time parts, zone keys, periods, JSON fields
  operators/  DataFrame -> DataFrame transforms (KPIs, profiles, gauges, ...)
  plans/      end-to-end batch jobs taking (spark, tables_dir)
  streaming/  Structured Streaming jobs (KPI streams, live gauges, landing)
"""

__version__ = "0.1.0"
