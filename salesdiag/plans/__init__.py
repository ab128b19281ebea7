"""Reports and jobs built from the operators: coverage, deployment, peer
performance, the diagnosis registry, checks, feed, roster and planning."""
