"""Sinks: JSON files, search-index bulk files or a live index, compaction, upsert logs."""
