"""Structured Streaming jobs that keep tables current as rows land."""
