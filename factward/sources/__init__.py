"""Readers and writers. Paths may be local or on any file system configured in Spark."""
