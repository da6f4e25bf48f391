"""Batch jobs that modify a lake. After a failure, all tables stay readable and the next job refreshes stale layers."""
