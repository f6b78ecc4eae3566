"""DataFrame-to-DataFrame operators: cleaning, encoding, records, versions, quality and reports."""
