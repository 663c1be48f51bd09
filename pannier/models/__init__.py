"""Models that are trained on baskets, saved, and loaded for inference."""
