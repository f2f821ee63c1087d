"""Models trained on warehouse data for prediction, segmentation, recommendation and effect estimation."""
