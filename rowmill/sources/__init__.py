"""Data sources and storage: input tables, work folders and stored tables."""
