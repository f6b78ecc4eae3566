"""Reading landed snapshot lines, landed files, lookups, the run log and portal archives."""
