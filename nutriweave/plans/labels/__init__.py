"""Cleaning and analysis of branded food labels."""
