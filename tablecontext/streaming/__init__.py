"""Structured Streaming jobs that keep a store up to date as rows and replies arrive.

None of them uses a watermark, because a migration must not drop late data.
"""
