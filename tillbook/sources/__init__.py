"""Input table readers, output publishing and the shared staging workspace."""
