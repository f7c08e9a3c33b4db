"""Views, measures and report datasets over the star schema."""
