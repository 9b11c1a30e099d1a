"""Network analyses with accounts as nodes and postings as edges."""
