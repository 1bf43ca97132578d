"""Lightweight models trained on the stored incidents using aggregations."""
