"""Readers of the stored API responses and the tables parsed from them."""
