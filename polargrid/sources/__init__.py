"""Readers for radar tables, archive directories, raw volume files and per-site array stores."""
