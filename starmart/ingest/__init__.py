"""Ingestion of branch exports, terminal messages and generated rows into the transaction feed."""
