"""Readers for the raw inputs: observation feed, location index and archive responses."""
