"""Readers and writers for monthly files, stored tables, CSV and shared scratch space."""
