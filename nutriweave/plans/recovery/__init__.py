"""Recover quarantined values by mapping their retired codes to current foods."""
