"""Structured Streaming jobs that keep warehouse tables up to date.

No job uses a watermark: records are processed and duplicates are ignored however late they arrive.
Every job can be stopped at any point and restarted from the same checkpoint location, and the resulting
tables do not depend on micro-batch boundaries.
"""
