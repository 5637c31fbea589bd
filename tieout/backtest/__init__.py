"""Backtest the detectors on client data by injecting known leaks and hard negatives."""
