"""Image augmentation and tensor export."""
