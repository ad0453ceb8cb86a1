"""Reusable DataFrame operators: row changes, migration, checks, profiles."""
