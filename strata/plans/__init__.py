"""Jobs: raw load, daily curation, dated customer loads, checks, reports and analytics."""
