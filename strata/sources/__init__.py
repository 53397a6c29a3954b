"""Sources: landing-file listing, CSV and JSON loads, external tables, checked reads."""
