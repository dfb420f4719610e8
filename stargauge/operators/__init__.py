"""DataFrame transformations. None of them assumes that a key has few rows, or that a group or table is small."""
