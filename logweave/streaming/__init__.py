"""Structured Streaming versions of the jobs.

Every query keeps its progress and state in a checkpoint under the shared
folder, so a stopped query resumes where it left off.  Sinks are either
Spark's file sink (append, exactly once through its commit log) or a
per-batch writer that writes each micro-batch under its batch id, so that a
batch retried after a failure replaces nothing and adds nothing.
"""
