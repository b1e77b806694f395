"""Analysis of how vehicle permit quotas affect auction prices."""
