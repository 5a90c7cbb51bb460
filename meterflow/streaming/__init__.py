"""Structured Streaming jobs over trip files landing in a folder.

Every job reads new files with the declared raw schema, keeps its progress and
state in a checkpoint folder and writes exactly once: file sinks commit through
their own log, and results that change are published to a
:class:`~meterflow.streaming.tables.ReplacingTable` one folder per micro-batch,
so a replayed batch overwrites its own output instead of adding to it.

The deduplicating job is built the same way: each micro-batch is first
deduplicated as a batch, with partial aggregation, so a row delivered very many
times never crowds one task.
"""
