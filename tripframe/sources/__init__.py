"""Data sources and sinks: services, response bodies, result files, tables and views."""
