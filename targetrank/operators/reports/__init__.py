"""Rankings, statements and dossiers built from the stored scores."""
