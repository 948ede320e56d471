"""Training tables, cross-validation and model explanation with MLlib."""
