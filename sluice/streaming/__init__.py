"""Structured Streaming forms of the jobs, their keyed stores, topic replay and
state readers."""
