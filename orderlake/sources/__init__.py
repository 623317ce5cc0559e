"""Readers and writers at the edges of the jobs: tables, API pages, landing zone."""
