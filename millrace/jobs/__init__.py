"""Batch entry points that read a directory of tables and publish their results."""
