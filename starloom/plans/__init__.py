"""Batch jobs that load, build and maintain the warehouse."""
