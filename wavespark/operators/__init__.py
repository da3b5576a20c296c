"""DataFrame operators: harmonise, clean, deduplicate, profile, features, models."""
