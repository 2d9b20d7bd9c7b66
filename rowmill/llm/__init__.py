"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Unless documented otherwise, operators preserve all input rows (including duplicates) and columns,
and add their own output columns. An output column overwrites any input column of the same name.
Invalid UTF-8 bytes are decoded as U+FFFD.
"""
