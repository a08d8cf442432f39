"""Readers and writers: typed table loading and file-format round trips."""
