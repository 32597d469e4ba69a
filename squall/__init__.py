"""squall: a Spark warehouse of named storms and birth-name counts.

Raw inputs (a state list, headerless birth-name lines and storm-track
observations) are cleaned and shaped into eight warehouse tables, and a set
of analytic, quality and streaming jobs run over the same inputs.  Every job
is a DataFrame plan built from Spark's own expressions, so Catalyst and AQE
choose the physical strategy and the work scales with the cluster.

Layout:

* ``squall.sources``   – readers for the raw inputs and table sinks
* ``squall.functions`` – column expressions (cleaning, parsing, decoding)
* ``squall.operators`` – reusable DataFrame operators (dense keys, joins, bands)
* ``squall.plans``     – the warehouse tables and the analytic jobs
* ``squall.streaming`` – Structured Streaming ingest and stateful jobs
"""

__version__ = "0.1.0"
