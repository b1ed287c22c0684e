"""Runnable jobs: each reads the landing tables from a folder and returns a DataFrame."""
