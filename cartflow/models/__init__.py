"""Data preparation, training, explanation and evaluation for the cart abandonment classifiers."""
