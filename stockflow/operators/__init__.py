"""DataFrame operators: derived relations, reports, allocation, lineage,
compliance findings, matching, postings and imports."""
