"""Readers for the landed inputs: trip files, zone lookup, weather documents, holidays,
landing listings and model run records."""
