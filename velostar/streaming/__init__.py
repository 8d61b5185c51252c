"""Structured Streaming jobs over feed records arriving in any order, late or repeated.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (outputs are keyed by the batch id), so a stopped
job restarted on the same checkpoint neither loses nor repeats rows.
"""
