"""Models trained on posts and texts."""
