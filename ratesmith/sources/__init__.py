"""Readers for input tables and raw text files, and writers for results and intermediate tables."""
