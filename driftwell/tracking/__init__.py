"""Tracking tables and reporting queries for runs, models and served predictions."""
