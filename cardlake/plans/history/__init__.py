"""Change tracking and entity resolution for cards across snapshots."""
