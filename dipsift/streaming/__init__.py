"""Streaming jobs that incrementally update tables as deliveries and verdicts arrive.

Each job takes a streaming DataFrame and an output folder, processes all available data and returns
the stored result. The folder also holds the job's checkpoint, so a rerun resumes without losing or
duplicating rows. No watermarks are used, so late data is never dropped.
"""
