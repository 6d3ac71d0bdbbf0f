"""DataFrame-to-DataFrame transforms, usable on batch and (where stateless) streams."""
