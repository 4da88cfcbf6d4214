"""graphloom: community detection on large weighted graphs with Spark DataFrames.

Graphs are pairs of DataFrames (vertices, edges) keyed by ``graph_id`` so that
many graphs are processed by the same Spark jobs. The package offers:

* ``sources``   – readers for stored tables, Pajek files, edge lists,
  membership files and JSON run configurations, and text/JSON writers;
* ``operators`` – edge cleaning, the teleporting random walk (PageRank),
  map-equation clustering (greedy and batch merging), label propagation,
  partition quality (modularity), approximate sizing and the edge change feed;
* ``functions`` – column formulas (plogp, exit probability, code-length change)
  and distributed ranking helpers;
* ``plans``     – end-to-end jobs over a folder of tables;
* ``streaming`` – the change feed applied with Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
