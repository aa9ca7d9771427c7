"""Readers for the raw inputs: CSV drops, workbooks and message topics."""
