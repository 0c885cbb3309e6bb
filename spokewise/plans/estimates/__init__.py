"""Sketch-based approximations and statistical estimates."""
