"""Data sources and sinks: the landing zone, input tables, the warehouse and exports."""
