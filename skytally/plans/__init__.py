"""Batch jobs. Each takes its inputs and an output directory, and is safe to rerun if interrupted."""
