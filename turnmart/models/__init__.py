"""The three fact tables and three daily marts, defined as pure DataFrame transformations."""
