"""Structured Streaming jobs.

Each takes a streaming DataFrame and its output locations, and returns a `StreamJob` that can run
indefinitely on a trigger or process the available data and stop. All jobs resume from their
checkpoint and apply each micro-batch exactly once, even when it is retried after a failure.
"""
