"""Structured Streaming jobs that incrementally update a warehouse as trip files arrive.

Each job returns its running query and resumes from its checkpoint in the warehouse.
"""
