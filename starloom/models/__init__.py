"""Predictive models. Each is trained on historical data only and evaluated against a naive baseline."""
