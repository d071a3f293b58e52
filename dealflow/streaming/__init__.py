"""Incremental, checkpointed versions of the loaders and running aggregates."""
