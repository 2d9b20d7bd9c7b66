"""Structured Streaming jobs that stop and resume without losing or duplicating rows."""
