"""Batch jobs that write tables or reports. Each is safe to rerun after an interruption."""
