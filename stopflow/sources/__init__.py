"""Data sources for rosters, pages, landed files and messages."""
