"""Impact of a self-service portal on the use of property agents in flat resales."""
