"""Similarity search, clustering and estimation for food flavonoid profiles."""
