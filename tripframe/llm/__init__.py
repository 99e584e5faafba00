"""Prepare training data for language models: extract, score, deduplicate, sanitise, mix and pack.

The rest of the library does not depend on this package. See README.md in this directory for usage.
"""
