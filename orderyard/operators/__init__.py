"""Relational building blocks composed by the jobs: ids, latest rows, upserts, lookups."""
