"""bookloom: turn whole libraries of e-books into narration work on Spark.

Two families of DataFrame jobs:

* content: EPUB uploads -> validated archives -> XHTML documents -> paragraphs ->
  clean chapter text -> byte-bounded speech chunks -> speech audio -> chapter audio;
* tracking: queue messages -> validated lifecycle events -> statuses, chapter sets,
  counters, completions, stitch triggers and progress reports.

Operators are plain functions from DataFrames to DataFrames (``bookloom.operators``);
``bookloom.plans`` wires them to stored tables; ``bookloom.streaming`` runs the same
logic with Structured Streaming.
"""

__version__ = "0.1.0"
