"""Structured Streaming jobs that incrementally update warehouse tables.

Readings can arrive months late, so no job uses a watermark: results never depend on arrival order
or on where a stream was stopped. State that grows with the data is stored in warehouse tables, where
it is reduced before each shuffle and a hot key cannot overload a single state-store partition.
"""
