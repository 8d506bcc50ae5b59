"""Composed jobs: snapshot, issues, refresh, backfill, request serving and reports."""
