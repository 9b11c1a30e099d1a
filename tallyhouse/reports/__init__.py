"""Reports built on the marts, the postings and the audit log."""
