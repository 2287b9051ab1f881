"""Batch jobs that generate, publish and maintain request data."""
