"""Wine laboratory samples and daily feature set selection for cultivar classification."""
