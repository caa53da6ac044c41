"""DataFrame transformations for cleaning, sessions, features and reports."""
