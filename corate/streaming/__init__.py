"""Structured Streaming jobs.

Each call incrementally processes the files that have arrived since the last call with the same
``output_dir``, updates the stored result, and returns it. Late data is always accepted, so no
watermarks are used.
"""
