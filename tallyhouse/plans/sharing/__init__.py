"""Define and publish views that are safe to share."""
