"""Structured Streaming jobs.

Each job stores its output table and checkpoint in one directory. When restarted on that directory, it
resumes without losing or duplicating rows. No job uses a watermark, so late data is never dropped.
"""
