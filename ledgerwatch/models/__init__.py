"""Baseline models for cards, terminals and cities to detect anomalies that fixed rules miss."""
