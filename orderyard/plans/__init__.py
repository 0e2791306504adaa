"""The warehouse jobs: feed typing, normalization, reports, changes, extracts, star and checks."""
