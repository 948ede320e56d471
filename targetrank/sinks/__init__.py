"""Table merges, versioned output directories and exports."""
