"""Reports over the star and the warehouse build jobs."""
