"""DataFrame-to-DataFrame operators.  Each one is lazy: it adds to the
caller's plan and leaves the choice of physical strategy to Catalyst."""
