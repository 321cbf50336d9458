"""Idempotent batch jobs for loading, table maintenance and publishing."""
