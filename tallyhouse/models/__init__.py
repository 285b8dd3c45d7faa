"""Statistical baseline models of the feed, used to validate new loads."""
