"""Jobs: consolidation, star schema, reports and loads, each a lazy DataFrame plan."""
