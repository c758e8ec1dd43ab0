"""Sources: routing of landed files and readers for JSON and CSV lines."""
