"""Machine learning models for client validity scoring, segmentation and stock recommendations."""
