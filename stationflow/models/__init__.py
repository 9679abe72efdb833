"""Trained models. Each is saved as a folder of tables, and scoring needs only that folder and new readings."""
