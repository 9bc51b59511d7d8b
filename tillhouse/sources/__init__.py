"""Data sources and sinks: input directories, the landing zone, the warehouse and databases."""
