"""Structured Streaming jobs over optimiser logs as files arrive."""
