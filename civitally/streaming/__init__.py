"""Structured Streaming jobs that read Parquet files from a landing folder.

By default, a job processes the available files and stops; the next run resumes from its checkpoint
in the warehouse. Files must arrive in feed order, but results do not depend on micro-batch
boundaries or on replays after a failure. No job uses a watermark, so late-arriving requests are
always counted.
"""
