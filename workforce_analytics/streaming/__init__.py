"""Structured Streaming jobs over the change feed and the scoring requests.

Every job reads its source with a fixed schema, keeps its progress in a
checkpoint folder, and writes each micro-batch's output to a folder named by
the batch id with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it.
"""
