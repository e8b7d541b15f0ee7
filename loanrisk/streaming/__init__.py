"""Structured Streaming jobs: request scoring, payment landing, change merge,
delinquency alerts and monthly balances, each restartable from its checkpoint."""
