"""Graph queries that traverse links between rows, between registrations, and through shared devices."""
