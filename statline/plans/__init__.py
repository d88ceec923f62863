"""Dataflows: cleaning, views, analytics, models and whole-pipeline jobs."""
