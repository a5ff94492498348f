"""Batch jobs and reports: each function reads the warehouse tables under ``base``."""
