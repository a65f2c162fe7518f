"""Lightweight models, trained on a stored table, that detect input that passes type conversion but is incorrect."""
