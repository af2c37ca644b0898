"""Graph and sparse-matrix analytics as Spark DataFrame jobs.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   -- readers for edge-list, adjacency-list and coordinate-matrix text,
  the typed tables, and the text and stage writers.
* ``functions`` -- column expressions for strict and lenient field parsing and for
  rendering result lines.
* ``operators`` -- the relational building blocks: degrees, sparse products,
  label propagation, connected components, Pregel-style iteration and sketches.
* ``plans``     -- end-to-end jobs and reports that compose the operators.
* ``streaming`` -- Structured Streaming versions of the link-graph reports.

Everything runs on Spark executors; Python only builds plans and, in iterative
operators, reads one convergence flag per round.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
