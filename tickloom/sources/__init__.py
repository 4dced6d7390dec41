"""Sources and sinks: input tables, topics, wire formats and day-partitioned tables."""
