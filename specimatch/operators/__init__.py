"""DataFrame -> DataFrame operators: filters, lookups, runs, extracts, matching, audits."""
