"""Data sources and sinks: deliveries, rate files and date-partitioned tables."""
