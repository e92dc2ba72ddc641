"""riskloom: equity market-risk analytics as Spark DataFrame jobs.

Every calculation is a ``DataFrame -> DataFrame`` operator over long tables
keyed by ticker, portfolio or date, so one job covers the whole universe.
``riskloom.plans`` wires the operators into named jobs that read the landed
tables from a folder; ``riskloom.streaming`` applies landed batches
incrementally; ``riskloom.sinks`` stores results with key-based upserts.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
