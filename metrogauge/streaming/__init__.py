"""Streaming jobs that incrementally update tables as input files arrive.

Each run processes the files added since the previous run, stops and returns the current table.
Rerun with the same ``output_dir`` to resume from the checkpoint; processing is exactly-once, even
after an interruption. Agencies revise their data years later, so no job sets a watermark.
"""
