"""Structured Streaming jobs that update tables incrementally as order files arrive.

No job uses a watermark, so late orders are never dropped and ids are deduplicated indefinitely.
"""
