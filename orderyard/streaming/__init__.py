"""Structured Streaming jobs that keep the model, daily totals, return flags and the
star current as feed rows arrive, one published state per micro-batch."""
