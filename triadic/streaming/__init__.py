"""Incremental maintenance of the interaction graph as log rows arrive."""
