"""Ranking and forecasting models that complement the fixed rules. All training is distributed."""
