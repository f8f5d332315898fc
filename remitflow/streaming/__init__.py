"""Structured Streaming jobs that incrementally update the tables in a `Store`.

Payment data can be arbitrarily late: a duplicate or correction may arrive months after the original.
A watermark therefore cannot bound the state store, so state that scales with a feed is stored in
partitioned tables. Each micro-batch reads only the affected partitions and shuffles only the
claims it contains. Tables keyed by claim alone are updated by appending. Every update is
idempotent, so replaying from a checkpoint is safe.
"""
