"""Structured Streaming jobs: continuous feed ingest, silver and mart maintenance, access review.

Every job keeps its progress in a checkpoint folder and can be stopped and
started again; results after a restart equal those of an uninterrupted run.
"""
