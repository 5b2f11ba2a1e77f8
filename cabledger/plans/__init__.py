"""Warehouse batch jobs: monthly ingestion, cleaning, report export and corrections."""
