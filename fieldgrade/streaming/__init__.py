"""Structured Streaming jobs for inventories, cells and advisor replies arriving over time.

Every job reads a landing folder with the file source, keeps its state in
Spark's state store under a checkpoint folder, and writes each micro-batch's
output into ``<table>/batch_id=<n>`` with an overwrite. A batch replayed after
a failure therefore replaces its own output, and the checkpoint guarantees no
input file is lost: a restart neither loses nor repeats a batch. Current
tables are read as the latest row per key over those batch folders.
"""
