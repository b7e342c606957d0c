"""Streaming jobs. Each ``start_*`` function takes streaming DataFrames and returns its query."""
