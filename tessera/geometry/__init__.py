"""Per-row geometry helpers used inside Arrow-batched Spark functions.

The modules here work on numpy arrays for one feature at a time; the Spark
side (``tessera.functions``) applies them to whole Arrow batches.
"""
