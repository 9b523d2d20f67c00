"""Graph analyses of the transit network built from observed journeys: connectivity, centrality and reachability."""
