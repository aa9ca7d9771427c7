"""Structured Streaming jobs: micro-batch writers, triggers and runs."""
