"""Batch jobs that write results to an output directory and report rejected records."""
