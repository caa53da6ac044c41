"""Structured Streaming jobs that incrementally update warehouse tables as events arrive.

Each job takes a stream and a warehouse and returns a writer, which ``runner.run`` starts. No job sets a
watermark, because a purchase that arrives months late must still update its session.
"""
