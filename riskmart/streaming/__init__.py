"""Structured Streaming versions of the loan and clickstream jobs."""
