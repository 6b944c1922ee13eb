"""Readers for the input tables: stream lines, metric logs, corpus, lexicons."""
