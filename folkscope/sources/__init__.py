"""Readers for raw responses, pages and saved files, and writers for results."""
