"""Structured Streaming jobs that incrementally update tables as files arrive.

A job processes all available files and stops, or keeps running if given a ``poll_interval`` such
as ``30 minutes``. In both modes it resumes from the checkpoint in its output directory.

Late data is never dropped, so no job uses a watermark. Tables are partitioned by day or by key,
and each micro-batch reads and writes only the partitions it affects, regardless of their age.
"""
