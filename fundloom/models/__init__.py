"""Models for fund forecasting, lapse prediction, investor segmentation and personalized fund recommendations."""
