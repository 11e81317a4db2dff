"""Lineage fingerprints that let a resumed run check whether an output is up to date."""

import hashlib


def fingerprint(*inputs: object) -> str:
    """Return a short hash of the given inputs and settings, for change detection."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]
