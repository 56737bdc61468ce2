"""DataFrame-to-DataFrame transformations that write nothing except checkpoints."""
