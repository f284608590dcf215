"""Models fitted on bars: the anomaly detector, its evaluation, and volume and regime models."""
