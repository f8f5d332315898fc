"""Prediction and scoring models trained on historical claims and payments."""
