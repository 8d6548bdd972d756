"""Structured Streaming jobs: change-feed upserts, incremental panel refresh,
on-time revenue totals and export ingestion. Every stream keeps its progress
in a checkpoint folder and writes with idempotent merges or partition
overwrites, so a stop and restart neither loses nor double-applies input."""
