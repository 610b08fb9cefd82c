"""Jobs: operators composed into the reports and audits, reading the stored tables."""
