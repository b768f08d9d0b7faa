"""Models trained on match attempts."""
