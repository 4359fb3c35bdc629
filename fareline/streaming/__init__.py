"""Structured Streaming jobs.

Each function starts a query and returns it. With a trigger interval in ``every`` (such as
``"30 seconds"``), the query runs until stopped; otherwise it processes the available data and
terminates. Either way it resumes from its checkpoint without data loss or duplicates. No job sets
a watermark, because meters can report days late and late events must not be dropped.
"""
