"""Models trained on viewing data for prediction, segmentation, recommendation and effect estimation."""
