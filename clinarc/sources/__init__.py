"""Sources and sinks: raw tables, landed files, archives, the ledger, stored tables."""
