"""ledgerlens: warehouse data-quality and analysis jobs on Spark DataFrames.

Subpackages:
  sources    declared table schemas, readers and validated table loading
  operators  reusable DataFrame -> DataFrame building blocks (duplicates,
             group extremes, window totals, running totals, constraints,
             hierarchies, connected components, sketches, fuzzy matching)
  functions  named SQL scalar functions registered in the catalog
  plans      the warehouse reports, one function per report
  streaming  Structured Streaming versions of the loading and monitoring jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
