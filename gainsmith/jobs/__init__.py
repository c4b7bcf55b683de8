"""Batch jobs that write to an output location."""
