"""Machine learning queries over the position history."""
