"""DataFrame operators of the reconciliation, each usable with ``DataFrame.transform``."""
