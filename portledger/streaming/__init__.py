"""Structured Streaming jobs that keep warehouse tables current as messages and files arrive."""
