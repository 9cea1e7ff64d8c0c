"""Structured Streaming jobs that read from file sources.

No job uses a watermark, because lines must be counted however late they arrive. Each job keeps its checkpoint and
tables in one directory and writes every micro-batch exactly once, so it can be stopped safely at any time.
"""
