"""Operators that turn raw web text into training data: extraction, filters, near-duplicate
classes, source mixing and token files.  Each module holds one operator; ``jobs`` runs them
over a folder of tables."""
