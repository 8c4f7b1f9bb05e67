"""Ridership, punctuality and network analysis over the clean stop events."""
