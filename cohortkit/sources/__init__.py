"""Data input and output: table schemas, readers and persisted results."""
