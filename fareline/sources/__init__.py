"""Data sources and sinks: landing zone, lake layers, warehouse and message topics."""
