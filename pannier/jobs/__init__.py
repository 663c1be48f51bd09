"""Batch jobs that read input data and write results to a caller-specified directory."""
