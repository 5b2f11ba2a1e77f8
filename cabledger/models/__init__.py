"""Models of fares, durations, tips, payments and demand.

Each model aggregates the trips in one or two passes. Any iterative fitting runs on the aggregates.
"""
