"""Graph algorithms with locations as nodes and routes as edges.

Trips are read once and aggregated to one row per route. The algorithms then iterate on that edge
list with joins and aggregations, checkpointing their state to the shared folder.
"""
