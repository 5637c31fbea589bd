"""Utilities that keep processing distributed across the cluster, regardless of data skew."""
