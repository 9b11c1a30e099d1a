"""Batch jobs: each computes and writes a result, quarantines invalid input and logs the run."""
