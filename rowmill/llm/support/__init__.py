"""Shared utilities for corpus operators: skew-tolerant joins, scratch tables and Arrow batches."""
