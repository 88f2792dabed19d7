"""Structured Streaming jobs.

Each job stores its checkpoint and tables under one `output` folder. When restarted on that folder, it resumes
with the unprocessed files. Corrections arrive weeks late and must still be applied, so no job sets a
watermark, and results do not depend on arrival order or batch boundaries.
"""
