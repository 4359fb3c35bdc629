"""Idempotent batch jobs that take directory paths and read and write stored tables."""
