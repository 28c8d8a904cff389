"""Structured Streaming jobs over export slices that arrive as files.

Each job keeps its progress in a checkpoint folder and writes per micro-batch
output that is idempotent on replay: a batch that is run again after a stop
overwrites exactly what its first attempt wrote. Jobs can run continuously or,
as here, with an ``availableNow`` trigger that processes every file present
and stops.
"""
