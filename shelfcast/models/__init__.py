"""Models fitted to the data: global MLlib models and lightweight per-product models."""
