"""Table maintenance: compaction and exports to landing directories."""
