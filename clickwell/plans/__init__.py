"""Batch jobs and reports over the click log and its dimensions."""
