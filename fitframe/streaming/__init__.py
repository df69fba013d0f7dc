"""Structured Streaming jobs that update predictions, models and statistics as files arrive."""
