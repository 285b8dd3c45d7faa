"""Structured Streaming jobs that incrementally update warehouse tables.

Sales can arrive arbitrarily late and be corrected at any time, so a watermark would drop data and
state could never expire. The committed tables therefore serve as the state: each micro-batch is
reduced to one row per key and merged into them, rewriting only the files that contain its keys.
"""
