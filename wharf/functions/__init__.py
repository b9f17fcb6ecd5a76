"""Column-level helpers: clock cutoffs, exact money arithmetic, masks and bounded broadcasts."""
