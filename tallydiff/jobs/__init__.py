"""Batch jobs that write their results to a path chosen by the caller."""
