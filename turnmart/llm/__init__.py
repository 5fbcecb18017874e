"""Prepare documents and conversations as training data for language models.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and a null ``doc_id`` is treated as a regular ID;
- text is never truncated, regardless of length;
- extra columns are ignored and never cause name collisions;
- empty input returns an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
