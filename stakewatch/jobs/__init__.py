"""Batch jobs that write and maintain the warehouse tables."""
