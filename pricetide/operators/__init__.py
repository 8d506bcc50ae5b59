"""Relational building blocks: accounts, responses, feed enrichment, batching, requests."""
