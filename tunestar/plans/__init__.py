"""Plans: the star builders, checks, analytics and models, as DataFrame jobs."""
