"""Structured Streaming jobs, and utilities to run them live or replay historical data."""
