"""Prediction post-processing: logs, monitoring, campaign targeting and segmentation."""
