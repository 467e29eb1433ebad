"""Jobs: the warehouse load, the report, its incremental refresh, analyses and audits."""
