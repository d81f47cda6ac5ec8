"""Readers and writers for the monitoring tables."""
