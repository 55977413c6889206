"""Runnable jobs: each reads a typed trace store and returns one result."""
