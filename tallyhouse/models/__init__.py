"""Models trained on the postings."""
