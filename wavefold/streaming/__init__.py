"""Structured Streaming jobs over the feed of late-arriving and edited responses.

Each job processes all available data, stops, and returns its output table. A rerun with the same ``output``
resumes from the checkpoint, whether the last run crashed or succeeded, and processes each delivery exactly once.
"""
