"""Reading the sheet and its companion tables, and writing result tables."""
