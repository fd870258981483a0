"""DataFrame -> DataFrame transforms. Each serves batch and, where it is
stateless or a windowed aggregate, streaming input alike."""
