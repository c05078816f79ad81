"""DataFrame transformations for each step of a load, with supporting join and id assignment utilities."""
