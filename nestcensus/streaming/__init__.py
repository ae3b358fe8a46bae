"""Streaming jobs over the brood submission feed (Structured Streaming).

Every job keeps its progress in a checkpoint folder, so a stopped job restarts where
it left off. Sinks are either Spark's exactly-once file sink or a ``BatchLog`` keyed
by micro-batch id, which ignores a batch it has already committed.
"""
