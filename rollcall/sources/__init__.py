"""Declared schemas, readers and writers for the capture and result tables."""
