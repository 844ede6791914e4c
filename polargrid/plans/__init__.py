"""Batch jobs that compose operators into pipelines and write their results under an output path."""
