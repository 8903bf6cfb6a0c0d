"""Structured Streaming jobs that keep results exact across late rows, re-deliveries and restarts."""
