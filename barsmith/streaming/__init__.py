"""Structured Streaming versions of the live paths.

Every job takes a streaming DataFrame (or a folder of arriving files), a sink
path and a checkpoint location; progress and state live in the checkpoint,
so a stopped job resumes without losing or repeating input.
"""
