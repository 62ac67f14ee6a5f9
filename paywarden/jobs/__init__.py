"""Batch jobs that write persistent output."""
