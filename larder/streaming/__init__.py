"""Structured Streaming versions of the menu and weather jobs.

Landed files arrive in a landing folder as Parquet drops (one per landed
source file for line tables, one per load for the weather table). Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off without losing or repeating a file; each micro-batch's output is
written idempotently, so a replayed batch leaves the same result.
"""
