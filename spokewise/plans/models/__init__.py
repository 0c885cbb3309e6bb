"""Prediction and segmentation models for roll-out planning."""
