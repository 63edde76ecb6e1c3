"""Streaming jobs that update tables as documents, files, laps and samples arrive.

Rows can arrive days late and more than once, and none may be dropped, so no watermark can safely
evict state. The queries are therefore stateless: each micro-batch is compared with the persisted
tables, which already hold the full history. Results do not depend on arrival order, batch size or restarts.
"""
