"""Batch jobs that read from and write to folders. Each is safe to rerun after a failure."""
