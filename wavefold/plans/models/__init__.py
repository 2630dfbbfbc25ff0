"""Training and evaluation of the pay and gender models."""
