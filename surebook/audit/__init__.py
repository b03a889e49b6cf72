"""Write, search and report on the audit log of data corrections."""
