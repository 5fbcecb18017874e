"""Readers for logs and input tables, and storage for the tables derived from them."""
