"""Structured Streaming jobs.

Each job processes all available data in its source and then stops. When restarted with the same `output`
directory, it resumes from its checkpoint without losing or duplicating rows.
"""
