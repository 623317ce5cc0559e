"""Reusable DataFrame operators: de-duplication, top-k, checks, sketches."""
