"""Structured Streaming jobs that update tables as files arrive.

Data can arrive weeks late and no row may be dropped, so the jobs do not use watermarks. State is kept
in RocksDB or in each job's stored tables, never on an executor's heap.
"""
