"""Table maintenance: repairs, incremental merges, purges, cascading changes and archiving."""
