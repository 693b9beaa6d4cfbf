"""Idempotent warehouse batch jobs. Rerunning a job never duplicates or loses rows."""
