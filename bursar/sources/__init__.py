"""Data sources and sinks: table schemas, extracts, warehouse tables and scratch storage."""
