"""Features built only from data available at signup, and their fitted preprocessing state."""
