"""Warehouse storage and maintenance: fact table, document collections, archive and quarantine."""
