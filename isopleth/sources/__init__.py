"""Source tables and the transformations that convert each publisher's format to tidy data."""
