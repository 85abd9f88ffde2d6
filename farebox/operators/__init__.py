"""Reusable DataFrame operators: relational, quality, loads and storage."""
