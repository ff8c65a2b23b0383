"""Spark jobs for community audiences, friendship graphs, photo archives, film reviews and chat logs."""

__version__ = "0.1.0"
