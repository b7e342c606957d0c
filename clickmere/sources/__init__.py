"""External I/O: input tables, the event topic, files, stored tables and models."""
