"""Readers of the landed inputs and of lake tables, and day-partitioned sinks."""
