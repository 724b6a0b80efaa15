"""Structured Streaming implementations of the loads and reports."""
