"""Readers and writers for CSV, JSON requests, small documents and incrementally written tables."""
