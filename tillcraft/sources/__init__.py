"""Readers for landed files and pushed payloads, and the layer-table store."""
