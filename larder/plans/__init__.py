"""Batch jobs. Each reads only persisted output of upstream jobs, so it can run independently."""
