"""Materialized views that Structured Streaming updates incrementally as files arrive.

Rows may arrive weeks late and must still be included, so no view uses a watermark. Results are independent of
arrival order, micro-batch boundaries and restarts.
"""
