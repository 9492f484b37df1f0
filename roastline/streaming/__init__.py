"""Continuous and incremental maintenance of the marts.

Streams use Structured Streaming with a declared schema and a checkpoint folder, so
a restarted job resumes where it stopped. Sinks that must retract rows (a later
arrival can remove an earlier one) keep a bucketed landing table and rewrite only
the buckets a micro-batch touches, with dynamic partition overwrite; every step is
a pure function of the landed rows, so re-running a batch is harmless.
"""
