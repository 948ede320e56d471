"""Evidence graph construction, centrality measures and link prediction."""
