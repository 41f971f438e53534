"""DataFrame operators: staging models, marts, checks, reports, lineage and catalog."""
