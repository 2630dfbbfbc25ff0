"""Normalization of free-text technology and job title answers."""
