"""Structured Streaming versions of the ledger, packet matching, bank legs and calendar."""
