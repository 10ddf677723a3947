"""Readers and writers for all input and output formats used by the jobs."""
