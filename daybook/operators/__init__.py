"""Generic DataFrame transformations, independent of business logic and storage."""
