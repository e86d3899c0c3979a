"""Structured Streaming jobs that keep warehouse tables current from change feeds."""
