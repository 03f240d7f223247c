"""Batch jobs. Each reads a source, writes tables under a target directory and is safe to rerun."""
