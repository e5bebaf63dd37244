"""Readers and writers for input tables, order exports, job outputs and stored tables."""
