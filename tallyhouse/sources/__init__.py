"""Readers and writers for raw files, landed batches, the operational database and the warehouse."""
