"""DataFrame-to-DataFrame operators over clean register rows and their totals."""
