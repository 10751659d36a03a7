"""meterbox: a Spark-native warehouse for metered trip records.

The package loads monthly trip files idempotently, conforms and deduplicates
feeds of different shapes, builds a star schema and a monthly revenue mart,
checks their quality and answers analytic questions about them. Every job is
a DataFrame plan; nothing collects trip rows to the Spark driver.

Layout:
    sources/    readers for tables, CSV text, JSON documents and file lists
    functions/  Column-returning expressions (casts, keys, durations, labels)
    operators/  generic DataFrame operators (joins, merges, checks, writers)
    plans/      the warehouse models, landing loads, reports and their jobs
    streaming/  Structured Streaming loads of arriving monthly files
"""

__version__ = "0.1.0"
