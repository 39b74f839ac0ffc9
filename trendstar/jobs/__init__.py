"""Batch jobs: each reads stored data, applies a plan and writes the result."""
