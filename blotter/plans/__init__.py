"""Batch jobs that orchestrate sources, operators and sinks and report a summary of each run."""
