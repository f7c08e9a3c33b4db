"""Batch jobs that build, publish and maintain a warehouse."""
