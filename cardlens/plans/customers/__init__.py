"""Customer spend, value and segmentation based on purchase history."""
