"""Tests for the turnmart library."""
