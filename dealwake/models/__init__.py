"""Prediction and segmentation models trained on the replica tables."""
