"""Graph analytics on Spark with a graph held as two DataFrames.

A graph is a vertex table (``id`` plus properties) and an edge table
(``src``, ``dst`` plus properties).  The library loads such graphs from raw
dumps, aggregates and spreads values along edges, finds least-cost routes,
ranks vertices with PageRank and measures how ranks settle, merges change
logs into a link table, and runs the same loaders and counters as
Structured Streaming jobs.  Everything runs as Spark DataFrame plans.
"""

from edgetables.operators.graph import PropertyGraph

__all__ = ["PropertyGraph"]
