"""Data sources and sinks: CSV uploads, input tables, the warehouse and scratch storage."""
