"""Batch jobs that update a warehouse: sync, models, reports, alerts and the daily run."""
