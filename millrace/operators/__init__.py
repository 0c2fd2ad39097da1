"""Time-series operators not built into Spark, designed so that no task has to hold an entire series."""
