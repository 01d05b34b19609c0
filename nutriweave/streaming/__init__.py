"""Structured Streaming versions of the load, integration and change feed jobs.

Each job processes the files that have arrived since its last run and returns its stored output, or
keeps running if `interval` is set. Checkpoints are stored in `out_dir`; rerun with the same
directory to resume without losing or duplicating rows.

No job sets a watermark, because rows can arrive arbitrarily late and must still be processed.
"""
