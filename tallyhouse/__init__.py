"""Sales analytics for a web shop on Apache Spark: load, report, forecast and monitor."""
