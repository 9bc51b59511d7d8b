"""Batch jobs that read, transform and write the tables. Every job is safe to rerun."""
