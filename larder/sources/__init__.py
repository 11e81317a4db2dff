"""Readers and writers for nested exports, keyed tables, stage outputs and scratch space."""
