"""Structured Streaming jobs, and queries that run them over all available input in a data directory.

Trades can arrive days late and bars are revised for weeks, so a short watermark would drop valid data.
The jobs therefore keep their state in their partitioned target table instead of Spark's state store: each
micro-batch reads only the affected partitions, late data is never dropped, and the result does not depend
on arrival order or batch boundaries. The exception is ``minute_bars``, which uses a watermark and the state
store because its purpose is to emit finalized bars.
"""
